"""Readings whose meaning is certain although their text is not as it should be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import parse_int
from airshed.operators.cleaning import flatten_raw, reason

#: Times closer to 1970 than this many milliseconds, some three years, are in seconds.
SECONDS_BELOW = 100_000_000_000


def repair(raw: DataFrame) -> DataFrame:
    """Typed rows with their texts as stored, ``repaired``, and a ``reason`` if they stay invalid.

    White space around a value goes, and so does a decimal point followed by zeros only. Times in seconds
    become milliseconds. ``repaired`` is true if cleaning alone rejects the row or reads it differently.
    """
    trimmed = lambda c: F.btrim(c, F.lit(" \t\r\n"))
    mended = lambda c, kind: parse_int(F.regexp_replace(trimmed(F.col(c)), r"\.0+\z", ""), kind)
    rows = _once(flatten_raw(raw).withColumnRenamed("gisjoin", "key_text"), gisjoin=trimmed(F.col("key_text")),
                 plain_aqi=parse_int(F.col("aqi_text"), "int"), plain_epoch=parse_int(F.col("epoch_text"), "bigint"))
    # most texts are integers already, and only the others need mending
    rows = _once(rows, aqi=F.coalesce("plain_aqi", F.when(F.col("plain_aqi").isNull(), mended("aqi_text", "int"))),
                 epoch=F.coalesce("plain_epoch", F.when(F.col("plain_epoch").isNull(), mended("epoch_text", "bigint"))))
    epoch = F.when(F.col("epoch").between(1 - SECONDS_BELOW, SECONDS_BELOW - 1), F.col("epoch") * 1000).otherwise(F.col("epoch"))
    same = (F.col("key_text").eqNullSafe(F.col("gisjoin")) & F.col("aqi").eqNullSafe(F.col("plain_aqi"))
            & F.col("epoch_ms").eqNullSafe(F.col("plain_epoch")))
    return (rows.withColumn("epoch_ms", epoch).withColumn("repaired", ~same)
            .withColumn("reason", reason(F.col("gisjoin"), F.col("aqi"), F.col("epoch_ms"))).drop("plain_aqi", "plain_epoch"))


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are worked out once a row, however often later steps and filters use them."""
    values = F.array(F.struct(*(c.alias(name) for name, c in columns.items())))
    return rows.withColumn("_values", values).select(*rows.columns, F.inline_outer("_values"))
