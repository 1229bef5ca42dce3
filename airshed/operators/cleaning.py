"""Validation and flattening of raw readings and county features.

A raw reading is valid when its key is present, its AQI text is an integer
within 32 bits and its epoch text is an integer within 64 bits.  Values are
kept exactly as stored: no trimming, no case change, and repeated rows stay.
Invalid rows are never dropped silently; they go to a quarantine output with
the first failing test as the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import is_int, parse_int

REASON_BROKEN = "broken_file"
REASON_KEY = "missing_key"
REASON_AQI = "bad_aqi"
REASON_EPOCH = "bad_epoch"


def flatten_raw(raw: DataFrame) -> DataFrame:
    """Unrolls the nested epoch without validating anything.

    Columns: gisjoin, aqi_text, epoch_text, source_file (and file_time when present).
    """
    cols = [
        F.col("GISJOIN").alias("gisjoin"),
        F.col("aqi").alias("aqi_text"),
        F.col("epoch_time").getField("$numberLong").alias("epoch_text"),
    ]
    extra = [c for c in ("source_file", "file_time", "broken") if c in raw.columns]
    return raw.select(*cols, *extra)


def reason(gisjoin: Column, aqi: Column, epoch: Column) -> Column:
    """The first value that is missing, or null if none is."""
    return (F.when(gisjoin.isNull(), F.lit(REASON_KEY))
             .when(aqi.isNull(), F.lit(REASON_AQI))
             .when(epoch.isNull(), F.lit(REASON_EPOCH)))


def classify(raw: DataFrame) -> DataFrame:
    """Flattened raw rows with parsed ``aqi``, ``epoch_ms`` and a ``reason``.

    ``reason`` is null for a valid row, else the first failing test.
    """
    flat = flatten_raw(raw)
    typed = (flat.withColumn("aqi", parse_int(F.col("aqi_text"), "int"))
                 .withColumn("epoch_ms", parse_int(F.col("epoch_text"), "bigint")))
    first = reason(F.col("gisjoin"), F.col("aqi"), F.col("epoch_ms"))
    if "broken" in flat.columns:
        first = F.when(F.col("broken"), F.lit(REASON_BROKEN)).otherwise(first)
    return typed.withColumn("reason", first)


def _is_valid(flat: DataFrame) -> Column:
    """Whether a flattened row has no failing test; never null."""
    valid = F.col("gisjoin").isNotNull() & is_int(F.col("aqi_text"), "int") & is_int(F.col("epoch_text"), "bigint")
    return valid & ~F.coalesce("broken", F.lit(False)) if "broken" in flat.columns else valid


def valid_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed readings table: gisjoin, aqi, epoch_ms (plus ``keep`` columns)."""
    flat = flatten_raw(raw)
    # the texts of a valid row have passed their shape test, so a plain cast gives their values
    return flat.where(_is_valid(flat)).select(
        "gisjoin", F.col("aqi_text").try_cast("int").alias("aqi"), F.col("epoch_text").try_cast("bigint").alias("epoch_ms"), *keep)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Quarantine rows: raw values, source_file and the reason."""
    rows = classify(raw)
    return rows.where(~_is_valid(rows)).select("gisjoin", "aqi_text", "epoch_text", "source_file", "reason")


def state_from_file(source_file: Column) -> Column:
    """``linkedGeometry_<State>.json`` -> ``<State>``, kept as is."""
    return F.regexp_extract(source_file, r"^linkedGeometry_(.*)\.json$", 1)


def flatten_features(features: DataFrame) -> DataFrame:
    """County dimension rows, one per feature row, repeats kept.

    Columns: gisjoin, state, county, county_full.
    """
    return features.select(
        F.col("GISJOIN").alias("gisjoin"),
        state_from_file(F.col("source_file")).alias("state"),
        F.col("properties.NAME10").alias("county"),
        F.col("properties.NAMELSAD10").alias("county_full"),
    )


def county_dimension(features: DataFrame) -> DataFrame:
    """One row per county code.

    Rows that share GISJOIN are identical copies, so keeping any one of them
    is exact.  The feature table has a fixed size (one row per county), so
    this small aggregate never grows with the readings.
    """
    return flatten_features(features).dropDuplicates(["gisjoin"])
