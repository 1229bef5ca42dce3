"""Near-duplicate documents by weighted MinHash, verified on their real overlap.

A text is the multiset of its runs of five words; a text of one to four words is one run. Two texts
are near copies if their multisets overlap by 0.8 or more (sum of smaller counts over sum of larger
ones). Near copies, and copies of these, form a class, named by its smallest id.

Signatures come from BagMinHash. Each run of words owns random points in time, and on an axis of
weight that is cut at 1, 2, 4, 8 and so on. Points below the run's count take part, and each
register keeps the earliest one. Two texts agree in a register with the probability of their
overlap. Points come in order of time, so drawing stops when no register can change.

Equal texts are brought together first, so each different text is handled once. Texts that agree
in a band of registers meet in a bucket. There, each is compared with the best connected one; this
joins large groups without comparing all pairs. Texts that share a bucket but are still in different
classes are then compared if they also share one of their rarest runs.

Null texts and texts without words are like no other text. Rows with one id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.textbytes import NOT_SPACE, Hasher, mix, slices, words
from airshed.session import checkpoint_root

RUN = 5
OVERLAP = 0.8
#: A pair with an overlap of 0.8 misses all 20 buckets once in 40,000 times.
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
#: Groups of runs that are counted to tell rare ones from common ones.
_GROUPS = 1 << 18
#: Of the first 64 registers' last bits, so many differ at most. An overlap of 0.8 gives 6.4 on average.
_MOST_BITS = 20
#: Bits of a text's parity marks; runs that only one of two texts holds flip at most one each.
_MARKS = 512


def runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices as (first text, number of texts, text of each run of words, its hash), in order."""
    for first, data, bounds in slices(texts):
        text, start, end = words(data, bounds, NOT_SPACE)
        named = Hasher(data)
        name = named(start, end)
        n = len(bounds) - 1
        run = np.zeros(max(0, len(name) - RUN + 1), np.uint64)
        for k in range(RUN):
            run = run * np.uint64(0x9E3779B97F4A7C15) + name[k : k + len(run)]
        owner = text[: len(run)]
        whole = owner == text[RUN - 1 :][: len(run)]
        size = np.bincount(text, minlength=n)
        short = np.flatnonzero((size > 0) & (size < RUN))
        at = np.searchsorted(text, short)
        joined = np.concatenate([owner[whole], short])
        hashes = mix(np.concatenate([run[whole], named(start[at], end[at + size[short] - 1])]))
        order = np.argsort(joined, kind="stable")
        yield first, n, joined[order], hashes[order]


def _counted(text: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, count) of the distinct runs of each text."""
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], run[at], np.diff(np.append(at, len(run)))


def signatures(n: int, text: np.ndarray, run: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``REGISTERS`` times of the earliest points for each of ``n`` texts; infinite for a text without runs."""
    registers = np.full(n * REGISTERS, np.inf)
    # one process for each stretch of the weight axis that a run's count reaches into: (0,1], (1,2], (2,4], ...
    levels = 1 + np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, run, count = (np.repeat(x, levels) for x in (text, run, count))
    below = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.where(level > 0, below, 1.0)
    state, time = mix(run + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), np.zeros(len(run))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
        more = mix(state ^ np.uint64(0xA0761D6478BD642F))
        register = (more >> np.uint64(32)) % np.uint64(REGISTERS)
        weight = below + (more & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * length
        hit = weight < count
        np.minimum.at(registers, text[hit] * REGISTERS + register[hit].astype(np.int64), time[hit])
        latest = registers.reshape(n, REGISTERS).max(1)
        on = time < latest[text]
        text, state, time, below, length, count = (x[on] for x in (text, state, time, below, length, count))
    return registers.reshape(n, REGISTERS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, bits, bands = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros((len(batch), BANDS), np.uint64)
        for first, n, text, run in runs(batch["text"]):
            size[first : first + n] = np.bincount(text, minlength=n)
            registers = mix(signatures(n, *_counted(text, run)).view(np.uint64))
            bits[first : first + n] = np.packbits((registers[:, :64] & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)[:, 0]
            band = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band * np.uint64(3) + registers[:, k::ROWS])
            bands[first : first + n] = band
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], pa.array(size), pa.array(bits),
                                          pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()))],
                                         ["doc_id", "copy", "size", "bits", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted 32-bit names of a text's runs; the second of two equal runs has another name than the first."""
    for batch in batches:
        out = [b""] * len(batch)
        for first, n, text, run in runs(batch["text"]):
            text, run, count = _counted(text, run)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, run = np.repeat(text, count), mix(np.repeat(run, count) + nth.astype(np.uint64)) >> np.uint64(32)
            run = np.sort(run | text.astype(np.uint64) << np.uint64(32)).astype(np.uint32)
            cuts = np.searchsorted(text, np.arange(n + 1))
            for i in range(n):
                out[first + i] = run[cuts[i] : cuts[i + 1]].tobytes()
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "runs"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["runs_a"], batch["runs_b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(shared >= OVERLAP * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(runs_of: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough."""
    a, b = (runs_of.select(F.col("doc_id").alias(k), F.col("runs").alias(f"runs_{k}")) for k in "ab")
    return (pairs.join(b, "b").join(a, "a").select("a", "b", "runs_a", "runs_b")
            .mapInArrow(_overlaps, "a long, b long").checkpoint())


def _may_overlap(size_a: Column, bits_a: Column, size_b: Column, bits_b: Column) -> Column:
    return (F.least(size_a, size_b) >= OVERLAP * F.greatest(size_a, size_b)) & (F.bit_count(bits_a.bitwiseXOR(bits_b)) <= _MOST_BITS)


def parity(run: np.ndarray) -> np.ndarray:
    """``_MARKS`` bits as 64-bit integers: whether the number of runs that fall on each bit is odd."""
    return np.packbits((np.bincount(run % _MARKS, minlength=_MARKS) & 1).astype(np.uint8)).view(np.int64)


def _marks_allow(size_a: Column, marks_a: Column, size_b: Column, marks_b: Column) -> Column:
    """False only if the texts surely overlap by less than ``OVERLAP``.

    Each run that one text has and the other lacks changes one mark, so the marks differ in no more
    places than the texts do. With that overlap, texts differ in a ninth of all their runs at most.
    """
    apart = sum(F.bit_count(marks_a[i].bitwiseXOR(marks_b[i])) for i in range(_MARKS // 64))
    return apart <= (size_a + size_b) * ((1 - OVERLAP) / (1 + OVERLAP)) + 1e-6


def components(links: DataFrame) -> DataFrame:
    """(doc_id, class): each id of a link and the smallest id that it is connected with.

    Neighbours are hung under the smallest one among them until nothing moves, which takes few
    rounds even for long chains. Smallest ids keep their place as stars.
    """
    edges, before = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").distinct()
        least = edges.groupBy("b").agg(F.min("a").alias("m"))
        edges = (edges.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("m").alias("a"))
                 .where("a < b").select("a", "b").distinct().checkpoint())
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("b").alias("doc_id"), F.col("a").alias("class")).union(edges.select("a", "a").distinct())
        before = now


def _stars(met: DataFrame) -> DataFrame:
    """Pairs of each member of a bucket with its centre: the member that meets most others in all buckets.

    The text that copies were made from is nearer to each copy than copies are to each other.
    """
    degree = met.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    centre = (met.join(degree, "doc_id").groupBy("bucket")
              .agg(F.max_by(F.struct("doc_id", "size", "bits"), F.struct("degree", -F.col("doc_id"))).alias("c")))
    near = _may_overlap(F.col("size"), F.col("bits"), F.col("c.size"), F.col("c.bits"))
    return (met.join(centre, "bucket").where((F.col("doc_id") != F.col("c.doc_id")) & near)
            .select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")).distinct())


def _apart(met: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, class) of texts that share a bucket with a text of another class."""
    placed = met.select("bucket", "doc_id").join(found, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    apart = placed.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y")
    return placed.join(apart.select("bucket"), "bucket", "left_semi").select("doc_id", "class").distinct()


def _rest(runs_of: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes that can overlap enough.

    Whatever order the runs are put in, two texts that overlap by 0.8 share one of the first fifth
    of their runs. With rare runs first, a passage that many texts hold brings no pairs about. How
    rare a run is comes from a table of fixed size that counts groups of runs. Pairs whose parity marks
    differ too much are left out within the join, which loses none that overlap enough.
    """
    held = runs_of.join(members, "doc_id").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_GROUPS, np.int64)
        for batch in batches:
            for x in batch["runs"]:
                np.add.at(total, np.frombuffer(x.as_buffer(), np.uint32) % _GROUPS, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["part", "n"])

    counted = held.select("runs").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(_GROUPS, np.int64)
    often[counted["part"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes, marks = [np.empty(0, np.uint32)], [], [np.empty(0, np.int64)]
            for x in batch["runs"]:
                run = np.frombuffer(x.as_buffer(), np.uint32)
                some = len(run) - int(np.ceil(OVERLAP * len(run) - 1e-9)) + 1
                parts.append(run[np.lexsort((run, often[run % _GROUPS]))[:some]])
                sizes.append(len(run))
                marks.append(parity(run))
            marks = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(marks)), _MARKS // 64).cast(pa.list_(pa.int64()))
            row = np.repeat(np.arange(len(sizes)), [len(x) for x in parts[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).astype(np.int64)), batch["doc_id"].take(pa.array(row)),
                                              batch["class"].take(pa.array(row)), pa.array(np.array(sizes, np.int64)[row]),
                                              marks.take(pa.array(row))],
                                             ["run", "doc_id", "class", "size", "marks"])

    first = held.select("doc_id", "class", "runs").mapInArrow(rarest, "run long, doc_id long, class long, size long, marks array<long>")
    mixed = first.groupBy("run").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y").select("run")
    first = first.join(mixed, "run", "left_semi").checkpoint()
    other = first.select("run", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "class", "size", "marks")))
    return (first.join(other, "run").where("doc_id < doc_id_b and class <> class_b")
            .where(F.least("size", "size_b") >= OVERLAP * F.greatest("size", "size_b"))
            .where(_marks_allow(F.col("size"), F.col("marks"), F.col("size_b"), F.col("marks_b")))
            .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size) for each id; a document without near copies is a class of its own."""
    checkpoint_root(documents.sparkSession)
    documents = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = (documents.withColumn("copy", F.unhex(F.md5("text"))).mapInArrow(
        _sign, "doc_id long, copy binary, size long, bits long, bands array<long>").checkpoint())
    first = signed.where("size > 0").groupBy("copy").agg(F.min_by(F.struct("doc_id", "size", "bits", "bands"), "doc_id").alias("t")).select("copy", "t.*")
    held = first.select(F.explode("bands").alias("bucket"), "doc_id", "size", "bits")
    shared = held.groupBy("bucket").agg(F.count("doc_id").alias("n")).where("n > 1")
    met = held.join(shared, "bucket").checkpoint()
    # the texts move once; only runs of texts that share a bucket are kept for the comparisons
    runs_of = (documents.join(met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
               .mapInArrow(_shingles, "doc_id long, runs binary").checkpoint())
    stars = _stars(met).checkpoint()
    links = _verified(runs_of, stars)
    rest = _rest(runs_of, _apart(met, components(links))).join(stars, ["a", "b"], "left_anti").checkpoint()
    links = links.union(_verified(runs_of, rest))
    same_text = signed.join(first.select("copy", F.col("doc_id").alias("first")), "copy").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    named = components(links.union(same_text).checkpoint())
    ids = signed.select("doc_id").distinct().join(named, "doc_id", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))
    sizes = ids.groupBy("class_id").agg(F.count("doc_id").alias("class_size"))
    return ids.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def _keyed(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with a ``key`` for each id and text: the id itself, or a large number for further texts of one id.

    ``repeated`` has the ids of more than one row, and the digest of the text that keeps the id.
    """
    other = F.shiftrightunsigned(F.xxhash64("doc_id", _digest()), 2) + F.lit(1 << 62)
    return (rows.join(repeated, "doc_id", "left")
            .withColumn("key", F.when(F.col("digest") != _digest(), other).otherwise(F.col("doc_id"))).drop("digest"))


def _digest() -> Column:
    return F.coalesce(F.md5("text"), F.lit(""))


def without_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id. Rows without an id stay.

    Rows with the same id and text are one document and stay once. Different texts under one id are
    documents of their own.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.struct("*").alias("row"), "doc_id", "text")
    repeated = (rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(_digest()).alias("digest"))
                .where("n > 1").select("doc_id", "digest").checkpoint())
    if repeated.isEmpty():
        copies = classes(documents).where("doc_id > class_id").select("doc_id")
        return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    rows = _keyed(rows, repeated)
    copies = classes(rows.select(F.col("key").alias("doc_id"), "text")).where("doc_id > class_id").select(F.col("doc_id").alias("key"))
    kept = rows.select("key", "row").join(copies, "key", "left_anti").dropDuplicates(["key"])
    return kept.select("row.*").union(documents.where(F.col("doc_id").isNull()))
