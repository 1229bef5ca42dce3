"""Pollution events that spread: polluted days linked over time and over county borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.components import components
from airshed.operators.health import pollution_episodes


def spreading_episodes(daily: DataFrame, neighbours: DataFrame, limit: float = 100) -> DataFrame:
    """One row per event: all polluted days that are linked, directly or through others.

    Days are linked if their dates are equal or consecutive, and their counties equal or neighbours.
    Days that follow each other in one county are an episode, so episodes are linked instead: those of
    neighbours that overlap or follow each other. They meet by month, not all with all.
    """
    episodes = pollution_episodes(daily, limit).withColumn("id", F.struct("gisjoin", "start_date")).checkpoint()
    month = lambda d: F.trunc(d, "month")
    months = F.sequence(month(F.col("start_date")), month(F.date_add("end_date", 1)), F.expr("interval 1 month"))
    spread = episodes.select("gisjoin", "id", "start_date", "end_date", F.explode(months).alias("month"))
    other = spread.select(F.col("gisjoin").alias("neighbour"), F.col("id").alias("b"), F.col("start_date").alias("other_start"),
                          F.col("end_date").alias("other_end"), "month")
    follow = (F.col("start_date") <= F.date_add("other_end", 1)) & (F.col("other_start") <= F.date_add("end_date", 1))
    links = (spread.join(F.broadcast(neighbours.where("gisjoin < neighbour")), "gisjoin").join(other, ["neighbour", "month"])
             .where(follow).select(F.col("id").alias("a"), "b").distinct())
    event = components(links).select(F.col("node").alias("id"), "component")
    best = F.min(F.struct((-F.col("peak_aqi")).alias("aqi"), "peak_date", "gisjoin"))
    return (episodes.join(event, "id", "left").groupBy(F.coalesce("component", "id").alias("event"))
            .agg(F.min(F.struct("start_date", "gisjoin")).alias("first"), F.max("end_date").alias("end_date"),
                 F.count_distinct("gisjoin").cast("int").alias("counties"), F.sum("days").alias("county_days"), best.alias("peak"))
            .select("first.start_date", F.col("first.gisjoin").alias("first_gisjoin"), "end_date", "counties", "county_days",
                    (-F.col("peak.aqi")).alias("peak_aqi"), "peak.peak_date", F.col("peak.gisjoin").alias("peak_gisjoin")))
