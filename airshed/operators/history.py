"""County codes and names that changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date
from airshed.operators.joins import fits_broadcast


def names_by_code(periods: DataFrame) -> DataFrame:
    """For each code a county ever had, all codes and names of that county with the dates they were valid.

    ``periods`` has one row per county, code and name: county_id, gisjoin, county, valid_from and valid_to, a
    date after the last valid one or null. A period ends when the next one of its county begins. A code that
    went from one county to another stands for the one that got it last.
    """
    turns = Window.partitionBy("county_id").orderBy("valid_from", "gisjoin", "county")
    single = periods.withColumn("valid_to", F.least("valid_to", F.lead("valid_from").over(turns))).where("valid_to is null or valid_from < valid_to")
    owner = periods.groupBy(F.col("gisjoin").alias("any_code")).agg(F.max(F.struct("valid_from", "county_id"))["county_id"].alias("county_id"))
    return owner.join(single, "county_id").select("any_code", F.col("gisjoin").alias("valid_gisjoin"), F.col("county").alias("valid_county"), "valid_from", "valid_to")


def named_by_date(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Every reading once, with the code and name of its county that were valid on its UTC date.

    Both are null for an unknown code and for a date outside all periods.
    """
    names = names_by_code(periods)
    names = F.broadcast(names) if fits_broadcast(names) else names
    day = utc_date("epoch_ms")
    valid = (F.col("gisjoin") == F.col("any_code")) & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return readings.join(names, valid, "left").select(*readings.columns, "valid_gisjoin", "valid_county")
