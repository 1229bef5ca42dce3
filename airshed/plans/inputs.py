"""Shared inputs of the jobs: the validated readings and the county dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import cleaning, joins
from airshed.sources import tables


def readings(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed readings of the raw export, repeats kept."""
    return cleaning.valid_readings(tables.raw_readings(spark, tables_dir), keep)


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened county features, one row per feature row."""
    return cleaning.flatten_features(tables.raw_features(spark, tables_dir))


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per county code."""
    return cleaning.county_dimension(tables.raw_features(spark, tables_dir))


def named_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings inner-joined to the dimension on the exact code."""
    dim = dimension(spark, tables_dir).select("gisjoin", "state", "county")
    return joins.join_dimension(readings(spark, tables_dir), dim, "gisjoin", "inner")
