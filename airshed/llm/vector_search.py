"""Exact top-k search: inner products of query tiles and shards of vectors.

Vectors become whole numbers, so scores and their ties are exact. Tasks pack their rows into
blocks. Each block of queries meets each block of vectors once, in a task of its own; there the
best ``k`` of the block are picked by partial selection. The short lists of a query are then merged
in steps of ``FAN_IN``, so no task gets all lists of a query at once.

Vectors that are null or empty, or hold a null or a number that isn't finite, take no part. Neither do
vectors whose length differs from that of most. Repeated rows count once; if an id has different
vectors, the smallest counts. A row never finds itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a tile of queries and of a shard of vectors, about.
TILE, SHARD = 2048, 16384
#: Queries multiplied at a time.
_STEP = 128
#: Short lists merged at once.
FAN_IN = 32


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows (vec_id, v) packed into blocks ``0..n-1`` of about ``size`` rows: (name, ids, vectors)."""
    count = max(1, -(-rows.count() // size))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, parts = [], []
        for batch in batches:
            ids.append(batch["vec_id"].to_numpy(zero_copy_only=False))
            parts.append(batch["v"].flatten().to_numpy(zero_copy_only=False))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([np.concatenate(ids).astype(np.int64).tobytes()], pa.binary()),
                 pa.array([np.concatenate(parts).astype(np.float64).tobytes()], pa.binary())], [name, f"{name}_ids", f"{name}_v"])

    return rows.repartition(count).mapInArrow(packed, f"{name} long, {name}_ids binary, {name}_v binary"), count


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, scores) of the ``k`` best vectors of each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2**53
    if not exact:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    for i in range(0, len(queries), _STEP):
        scores = queries[i : i + _STEP] @ vectors.T
        for own, row in zip(query_ids[i : i + _STEP], scores):
            row = row.astype(np.int64)
            lo, hi = np.searchsorted(ids, [own, own + 1])
            others = len(ids) - (hi - lo)
            row[lo:hi] = np.iinfo(np.int64).min
            some = min(k, others)
            if some:
                least = np.partition(row, len(row) - some)[len(row) - some]
                found = np.flatnonzero(row > least)
                ties = np.flatnonzero(row == least)
                ties = ties[(ties < lo) | (ties >= hi)][: some - len(found)]
                found = np.concatenate([found, ties])
                found = found[np.lexsort((ids[found], -row[found]))]
                yield own, ids[found], row[found]


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for each row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding; a component x counts as floor(scale * x).
    """
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
                           is_query.alias("is_query"), F.col("embedding").alias("e")).where(
        F.col("vec_id").isNotNull() & (F.size("e") > 0)
        & F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = whole.groupBy(F.size("e").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = (whole.where(F.size("e") == (size["n"] if size else 0))
             .groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("is_query").alias("is_query")))
    queries, tiles = _blocks(whole.where("is_query").select("vec_id", "v"), TILE, "tile")
    shards, count = _blocks(whole.select("vec_id", "v"), SHARD, "shard")
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    shards = shards.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
    width = size["n"] if size else 1

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[f"{n}_v"]).reshape(-1, width) for n in ("tile", "shard"))
                found = list(best(a, np.frombuffer(row["tile_ids"], np.int64), b, np.frombuffer(row["shard_ids"], np.int64), k))
                top = [[{"score": -s, "vec_id": i} for i, s in zip(x.tolist(), y.tolist())] for _, x, y in found]
                kind = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array([int(q) for q, _, _ in found], pa.int64()), pa.array([row["shard"]] * len(found), pa.int64()),
                                                  pa.array(top, kind)], ["query_id", "shard", "top"])

    # scores are negative here, so that the natural order of (score, id) is the wanted one
    top = queries.join(shards, ["tile", "shard"]).mapInArrow(searched, "query_id long, shard long, top array<struct<score:long,vec_id:long>>")
    while count > 1:
        top = top.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        count = -(-count // FAN_IN)
    return top.select("query_id", F.posexplode("top").alias("rank", "t")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "t.vec_id", (-F.col("t.score")).alias("score"))
