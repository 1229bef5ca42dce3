"""Runs of words that repeat with a period, as in texts that a generator got stuck on.

A run is a stretch of words that repeats at least twice, with the smallest period that it has, and
that can't be extended to either side. Runs are found from the text's suffixes, in order of the words
that they begin with. Neighbours in that order are united into classes, those with the longest common
beginning first. A class is an ordered set of positions. If two positions become neighbours in their
class and lie no further apart than their common beginning is long, then the words between them repeat:
their distance is a smallest period, and the run ends where the common beginning does. Each run shows up
once that way, at its first position.

Words are split at ASCII white space. A null text has no words and no runs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Run(NamedTuple):
    """``length`` words from word ``start`` on, each equal to the one ``period`` words before it."""

    start: int
    length: int
    period: int


RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the words that follow them, and how many words neighbours have in common."""
    n = len(codes)
    ranks, length = [codes], 1
    while ranks[-1].max() < n - 1:
        rank = ranks[-1]
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(np.diff(pair[order]) != 0)
        ranks.append(new)
        length *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for rank in ranks[-2::-1]:
        length //= 2
        same = (np.maximum(a, b) < n) & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        for x in (a, b, common):
            x[same] += length
    return order, common


def find(words: list[bytes], shortest: int = 12) -> list[Run]:
    """All runs of at least ``shortest`` words, by start, then period."""
    least = -(-shortest // 2)  # words that the first two periods of such a run have in common
    if len(words) < shortest or len(set(zip(*(words[i:] for i in range(least))))) > len(words) - least:
        return []
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    order, common = _suffixes(np.array(codes, np.int64))
    pairs = np.flatnonzero(common >= least)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]
    runs, classes = [], {}
    for i, j, length in zip(order[pairs].tolist(), order[pairs + 1].tolist(), common[pairs].tolist()):
        few, many = sorted((classes.setdefault(i, [i]), classes.setdefault(j, [j])), key=len)
        for first, second in _new_neighbours(few, many):
            period = second - first
            if period <= length and period + length >= shortest and (first == 0 or codes[first - 1] != codes[second - 1]):
                runs.append(Run(first, period + length, period))
        for x in few:
            insort(many, x)
            classes[x] = many
    return sorted(runs, key=lambda r: (r.start, r.period))


def _new_neighbours(few: list[int], many: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of different classes that are neighbours once the two classes are one."""
    for k, x in enumerate(few):
        at = bisect(many, x)
        if at and (k == 0 or few[k - 1] < many[at - 1]):
            yield many[at - 1], x
        if at < len(many) and (k == len(few) - 1 or many[at] < few[k + 1]):
            yield x, many[at]


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((r.start + r.period, r.start + r.length) for r in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def scan(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """doc_id, ``runs`` of each text, and ``collapsed``: its words without the repetitions, joined by spaces."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                found = find(words, shortest)
                runs.append(found)
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([[r._asdict() for r in found] for found in runs], _RUNS), pa.array(texts, pa.string())],
                ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, runs {RUNS}, collapsed string")
