"""Documents encoded by shared chunks and decoded again, with digests to compare them by."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.bpe import ChunkEncoder


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row; a null text has no ids.

    Chunks are shared by the documents of a task. Bringing equal chunks of all tasks together would
    move the whole corpus to save a part of the encoding.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t.as_py() or ""), np.int32) for t in batch["text"]]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row, for comparison with another encoder.

    The first digest is that of the decimal ids joined by commas, the second that of the text that
    the ids decode to.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        numbers = [str(i) for i in range(len(encoder.names))]
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch["text"]:
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), np.uint32).tolist()
                decoded = b"".join([encoder.names[i] for i in ids]).decode(errors="replace")
                counts.append(len(ids))
                of_ids.append(sha256(",".join([numbers[i] for i in ids]).encode()).hexdigest())
                of_texts.append(sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
