"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    folds: int, held_out: int) -> DataFrame:
    """At most ``rows`` rows (doc_id, text, label), picked by a hash of the id.

    Rows of the held-out fold, and labels other than 0 and 1, are left out. The sample is bounded,
    so sending it to every executor is safe at any size of the tables.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(rows)
