"""Packing of whole documents into as few sequences of one length as possible.

Only documents that are longer than a sequence are cut. Everything else is placed by the sum of
squares rule: count the open sequences of each remaining room, and put a document where the squares
of these counts add up to the least afterwards. That keeps open sequences of many different rooms, so
later documents find a place that they fill. Longer documents come first, and a new sequence is opened
only for one that fits nowhere.

Texts become ids once. What is packed afterwards is a few numbers for each piece, dealt evenly over
tasks. Each task fills its own sequences, so the loss is about half a sequence a task.

A null text is empty: only the end mark remains of it. Rows of one id and text are packed as often as
they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.word_ends import WordEndEncoder
from airshed.session import checkpoint_root

#: Pieces that one task packs, about.
PER_TASK = 25_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of each document of at most ``size`` ids, with a checksum of their ids."""
    mark = np.array([end], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEndEncoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + mark
                for i, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if name == "piece" else pa.int64()) for name, c in zip(names, columns)], names)

    names = [c.split()[0] for c in _PIECE.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(cut, _PIECE)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, for pieces in order of falling length."""
    open_with: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        rooms = length + np.flatnonzero(counts[length:])
        if len(rooms):
            # moving a sequence from room r to r - length changes the sum of squares by twice this, plus 2
            change = counts[rooms - length] - counts[rooms]
            if rooms[0] == length:
                change[0] = -counts[length] - 1  # a full sequence leaves the count
            room = int(rooms[change.argmin()])
            sequence = open_with[room].pop()
            counts[room] -= 1
        else:
            room, sequence, opened = size, opened, opened + 1
        sequences[i], offsets[i] = sequence, size - room
        if room > length:
            open_with[room - length].append(sequence)
            counts[room - length] += 1
    return sequences, offsets


def pack(documents: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """One row per piece: where it begins in its document, and where it lies in which sequence.

    ``tokenizer`` is a vocabulary file that every executor can read; ``end`` follows each document.
    """
    checkpoint_root(documents.sparkSession)
    cut = pieces(documents, tokenizer, size, end).checkpoint()
    tasks = -(-cut.count() // PER_TASK) or 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        # in an order that doesn't depend on how the rows came, so that a repeated task gives the same
        table = table.sort_by([("length", "descending"), *((c, "ascending") for c in ("doc_id", "piece", "ids_crc32"))])
        sequences, offsets = place(table["length"].to_numpy(), size)
        first = TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(first + sequences)).append_column("offset", pa.array(offsets)).to_batches()

    return cut.repartition(tasks).mapInArrow(packed, f"{_PIECE}, sequence_id long, offset long")
