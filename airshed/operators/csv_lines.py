"""Parsing headerless CSV reading lines held one per row.

A line is one CSV record ``gisjoin,aqi,epoch_ms``.  One trailing carriage
return is dropped; a line that is then empty is blank and skipped.  A line
is valid with exactly three fields, a non-empty key and integer AQI and
epoch text (no spaces, no decimals).  Everything else is rejected with the
first failing rule as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import csv_fields, parse_int, strip_one_cr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with parsed fields and a ``reason`` (null when valid)."""
    body = strip_one_cr(F.col("line"))
    parsed = (lines.withColumn("_body", body).where(F.col("_body") != "")
              .withColumn("_f", csv_fields(F.col("_body"))))
    three = F.size("_f") == 3
    parsed = (parsed
              .withColumn("gisjoin", F.when(three, F.element_at("_f", 1)))
              .withColumn("aqi", F.when(three, parse_int(F.element_at("_f", 2), "int")))
              .withColumn("epoch_ms", F.when(three, parse_int(F.element_at("_f", 3), "bigint"))))
    reason = (F.when(~three, F.lit("field_count"))
               .when(F.col("gisjoin") == "", F.lit("bad_key"))
               .when(F.col("aqi").isNull(), F.lit("bad_aqi"))
               .when(F.col("epoch_ms").isNull(), F.lit("bad_epoch")))
    return parsed.withColumn("reason", reason).drop("_body", "_f")


def csv_readings(lines: DataFrame) -> DataFrame:
    return (classify_lines(lines).where(F.col("reason").isNull())
            .select("line_id", "gisjoin", "aqi", "epoch_ms"))


def csv_rejects(lines: DataFrame) -> DataFrame:
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file", "line", "reason"))
