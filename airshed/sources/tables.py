"""Access to the stored input tables of a data folder.

A data folder holds one Parquet table per name (``aqi_raw.parquet``,
``county_features.parquet``, ``aqi_csv_lines.parquet``).  Only the columns a
job selects are read, because Spark prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export rows: GISJOIN, aqi, epoch_time, source_file, file_time."""
    return read_table(spark, tables_dir, "aqi_raw")


def raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw county features; geometry stays unread unless selected."""
    return read_table(spark, tables_dir, "county_features").select("GISJOIN", "properties", "source_file")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aqi_csv_lines")
