"""Packing: documents as token sequences of one length, with little padding.

Documents are packed as they come, within bounded memory. Each task keeps a fixed number of
sequences open. What is left of a document after its full sequences goes into the open sequence
where it fits best. If it fits into none, the fullest one is completed with the document's first
ids and leaves, and the rest goes on. At the end the open sequences are merged: the emptier ones
fill up the fuller ones. The last one is cut into sequences whose lengths are powers of two, which
need no padding. So padding does not grow with the number of tasks.

A null text is empty: only the end mark remains of it. Every id of a document lies in exactly one
piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airshed.llm.bpe import WordEncoder

#: Sequences that a task keeps open.
OPEN = 64
#: Sequences of one task, at most; the number of the task stands above it in a sequence's id.
_PER_TASK = 1 << 38
_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
SCHEMA = ", ".join(f"{c} long" for c in _COLUMNS)


class Piece(NamedTuple):
    """``ids`` of a document from ``start`` on, as little-endian unsigned 32-bit numbers."""

    doc: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])

    @property
    def length(self) -> int:
        return len(self.ids) // 4


class Packer:
    """Places pieces into sequences of ``size`` ids; ``emit`` gets the pieces of each finished one."""

    def __init__(self, size: int, emit: Callable[[list[Piece]], None], most_open: int = OPEN) -> None:
        self.size, self._emit, self._most = size, emit, most_open
        self._open: list[list[Piece]] = []
        self._room: list[int] = []

    def add(self, piece: Piece) -> None:
        while piece.length >= self.size:
            full, piece = piece.split(self.size)
            self._emit([full])
        while piece.length:
            fits = [(room, i) for i, room in enumerate(self._room) if room >= piece.length]
            if fits:
                self._put(min(fits)[1], piece)
                return
            if len(self._open) < self._most:
                self._open.append([piece])
                self._room.append(self.size - piece.length)
                return
            room, i = min(zip(self._room, range(len(self._room))))
            head, piece = piece.split(room)
            self._put(i, head)

    def _put(self, i: int, piece: Piece) -> None:
        self._open[i].append(piece)
        self._room[i] -= piece.length
        if not self._room[i]:
            self._emit(self._open.pop(i))
            self._room.pop(i)

    def close(self) -> None:
        """Merge what is open, and cut the last sequence to powers of two."""
        order = sorted(range(len(self._open)), key=self._room.__getitem__)
        pieces = [p for i in order for p in self._open[i]]
        left = sum(p.length for p in pieces)
        while pieces:
            want = self.size if left >= self.size else 1 << left.bit_length() - 1
            left -= want
            sequence = []
            while want:
                piece = pieces.pop(0)
                if piece.length > want:
                    piece, rest = piece.split(want)
                    pieces.insert(0, rest)
                sequence.append(piece)
                want -= piece.length
            self._emit(sequence)
        self._open, self._room = [], []


def pack(documents: DataFrame, tokenizer: str, size: int = 2048, end: int = 1) -> DataFrame:
    """One row per piece: where its ids lie in the document and in its sequence.

    ``tokenizer`` is a vocabulary file that every executor can read; ``end`` follows each document.
    Ids of sequences depend on how the rows are spread over tasks.
    """
    mark = np.array([end], np.uint32).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows = WordEncoder(tokenizer), [[] for _ in _COLUMNS]
        sequence = TaskContext.get().partitionId() * _PER_TASK

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for p in pieces:
                for column, value in zip(rows, (p.doc, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset)):
                    column.append(value)
                offset += p.length
            sequence += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], list(_COLUMNS))
            for column in rows:
                column.clear()
            return batch

        packer = Packer(size, emit)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + mark
                packer.add(Piece(doc, 0, ids, len(ids) // 4))
            yield flush()
        packer.close()
        yield flush()

    return documents.select("doc_id", "text").mapInArrow(packed, SCHEMA)
