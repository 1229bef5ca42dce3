"""Questions about counties in space over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import events, geography, profiles, ranking
from airshed.plans.inputs import readings
from airshed.session import checkpoint_root
from airshed.sources import tables


def nearest_reporting_county(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """For each county without readings in a year, the nearest county that has some."""
    checkpoint_root(spark)
    means = ranking.in_year(readings(spark, tables_dir), year).groupBy("gisjoin").agg(F.avg("aqi").alias("avg_aqi"))
    return geography.nearest_reporting(tables.read_table(spark, tables_dir, "county_features"), means)


def spreading_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pollution events that spread over neighbouring counties, with extent, duration and peak."""
    checkpoint_root(spark)
    daily = profiles.county_daily_means(readings(spark, tables_dir))
    return events.spreading_episodes(daily, geography.neighbours(tables.read_table(spark, tables_dir, "county_features")))
