"""Views of the county series for public health: episodes, design values, departures, report cards.

Readings are reduced to one row per county and day (or month) first, so every later step works on a
table whose size is the number of counties times that of days, however many readings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date, year_range_ms


def pollution_episodes(daily: DataFrame, limit: float = 100) -> DataFrame:
    """Runs of consecutive dates on which a county's daily mean is above ``limit``.

    Within a run, the date and its rank grow alike, so their difference names the run.
    """
    rank = F.row_number().over(Window.partitionBy("gisjoin").orderBy("date"))
    day = F.unix_date("date")
    peak = F.max(F.struct("avg_aqi", (-day).alias("before")))
    return (daily.where(F.col("avg_aqi") > limit).withColumn("run", day - rank).groupBy("gisjoin", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), peak.alias("peak"))
            .select("gisjoin", "start_date", "end_date", "days",
                    F.date_from_unix_date(-F.col("peak.before")).alias("peak_date"), F.col("peak.avg_aqi").alias("peak_aqi")))


def design_values(daily: DataFrame) -> DataFrame:
    """98th percentile of each county-year's daily means, and its mean over three calendar years.

    One day in fifty may be higher than the percentile: the largest mean counts for up to 50 days,
    the second largest for up to 100. A county-year has at most 366 daily means to sort.
    """
    days = F.size("means")
    yearly = (daily.groupBy("gisjoin", F.year("date").alias("year")).agg(F.sort_array(F.collect_list("avg_aqi"), asc=False).alias("means"))
              .select("gisjoin", "year", days.alias("days"),
                      F.element_at("means", (F.floor((days - 1) / 50) + 1).cast("int")).alias("p98")))
    three = Window.partitionBy("gisjoin").orderBy("year").rangeBetween(-2, 0)
    return yearly.withColumn("design_value", F.when(F.count("p98").over(three) == 3, F.avg("p98").over(three)))


def month_departures(readings: DataFrame) -> DataFrame:
    """Each county-month's mean against the county's mean over the same month of all other years."""
    date = utc_date("epoch_ms")
    monthly = (readings.groupBy("gisjoin", F.year(date).alias("year"), F.month(date).alias("month"))
               .agg(F.sum(F.col("aqi").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")))
    same = Window.partitionBy("gisjoin", "month")
    years = (F.count(F.lit(1)).over(same) - 1).cast("int")
    others = F.sum("n").over(same) - F.col("n")
    normal = F.when(others > 0, (F.sum("total").over(same) - F.col("total")) / others)
    return (monthly.select("gisjoin", "year", "month", (F.col("total") / F.col("n")).alias("avg_aqi"),
                           normal.alias("normal_aqi"), years.alias("other_years"))
            .withColumn("departure", F.col("avg_aqi") - F.col("normal_aqi")))


def report_card(readings: DataFrame, dim: DataFrame, year: int = 2020) -> DataFrame:
    """One row per county of ``dim``: the year's level, change, standing in the state and bad days."""
    (before, start), (_, end) = year_range_ms(year - 1), year_range_ms(year)
    both = readings.where((F.col("epoch_ms") >= before) & (F.col("epoch_ms") < end))
    daily = (both.groupBy("gisjoin", utc_date("epoch_ms").alias("date"), (F.col("epoch_ms") >= start).alias("now"))
             .agg(F.sum(F.col("aqi").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")))
    now, mean = F.col("now"), F.col("total") / F.col("n")
    county = daily.groupBy("gisjoin").agg(
        F.sum(F.when(now, F.col("n"))).alias("n"), F.sum(F.when(now, F.col("total"))).alias("total"),
        (F.sum(F.when(~now, F.col("total"))) / F.sum(F.when(~now, F.col("n")))).alias("last"),
        F.count_if(now & (mean > 100)).alias("bad"),
        F.max(F.when(now, F.struct(mean.alias("mean"), (-F.unix_date("date")).alias("before")))).alias("worst"))
    state = Window.partitionBy("state")
    avg = F.col("total") / F.col("n")
    return (dim.select("gisjoin", "state", "county").join(county, "gisjoin", "left").select(
        "gisjoin", "state", "county", F.coalesce("n", F.lit(0)).cast("bigint").alias("readings"), avg.alias("avg_aqi"),
        (avg - F.col("last")).alias("change"), (F.sum("total").over(state) / F.sum("n").over(state)).alias("state_avg_aqi"),
        F.when(avg.isNotNull(), F.rank().over(state.orderBy(avg.desc_nulls_last()))).cast("int").alias("state_rank"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("days_over_100"),
        F.date_from_unix_date(-F.col("worst.before")).alias("worst_date")))
