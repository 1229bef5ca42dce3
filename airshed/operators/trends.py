"""Weekly and yearly county series, their deltas and their largest changes.

Means are computed from the readings themselves (a yearly mean is not a
mean of weekly means).  After the first aggregate a county has at most one
row per week, about 53 per year, so the county-partitioned windows that
follow stay small no matter how skewed the readings are.  Both windows and
the final pick share the county partitioning, so there is one exchange for
the aggregate and one for the windows.

Deltas count observed rows, not calendar time: the next row is the next
observed period whatever the gap.  A county never sees another county's
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import iso_week, iso_week_year, us_week, us_week_year, utc_date

WEEK_RULES = ("us", "iso")
YEAR_BASES = ("week", "calendar")
ORDERS = ("time", "text")


def weekly_means(readings: DataFrame, week_rule: str = "us", year_basis: str = "week") -> DataFrame:
    """Mean AQI per county, year and week.

    ``week_rule`` is ``"us"`` (Sunday start, week 1 holds 1 January) or
    ``"iso"``.  ``year_basis="week"`` pairs the week with its week-based
    year; ``"calendar"`` pairs it with the calendar year of the date, which
    merges late-December days of week 1 into the January of the same year.
    """
    if week_rule not in WEEK_RULES or year_basis not in YEAR_BASES:
        raise ValueError(f"week_rule must be one of {WEEK_RULES}, year_basis one of {YEAR_BASES}")
    d = utc_date("epoch_ms")
    week = us_week(d) if week_rule == "us" else iso_week(d)
    if year_basis == "calendar":
        year = F.year(d)
    else:
        year = us_week_year(d) if week_rule == "us" else iso_week_year(d)
    return (readings.groupBy("gisjoin", year.alias("year"), week.alias("week"))
            .agg(F.avg("aqi").alias("avg_aqi")))


def yearly_means(readings: DataFrame) -> DataFrame:
    """Mean AQI per county and UTC calendar year."""
    return (readings.groupBy("gisjoin", F.year(utc_date("epoch_ms")).alias("year"))
            .agg(F.avg("aqi").alias("avg_aqi")))


def yearly_means_counted(readings: DataFrame) -> DataFrame:
    """Yearly means with the number of readings behind each."""
    return (readings.groupBy("gisjoin", F.year(utc_date("epoch_ms")).alias("year"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def series_order(order: str = "time", periods: tuple[str, ...] = ("year", "week")) -> list[Column]:
    """Sort keys of one county's series.

    ``"time"`` orders by the period numbers; ``"text"`` orders by the text
    ``year,week``, so week 10 sorts between weeks 1 and 2.
    """
    if order == "time":
        return [F.col(p) for p in periods]
    if order == "text":
        return [F.concat_ws(",", *[F.col(p).cast("string") for p in periods])]
    raise ValueError(f"order must be one of {ORDERS}")


def weekly_deltas(weekly: DataFrame, offset: int = 1, order: str = "time",
                  with_position: bool = False) -> DataFrame:
    """Each week with the next observed week of its county and the change in mean.

    ``with_position`` adds ``pos``, the week's place in the series order,
    computed in the same window so no second sort is needed.
    """
    w = Window.partitionBy("gisjoin").orderBy(*series_order(order, ("year", "week")))
    out = (weekly
           .withColumn("next_year", F.lead("year", offset).over(w))
           .withColumn("next_week", F.lead("week", offset).over(w))
           .withColumn("delta", F.lead("avg_aqi", offset).over(w) - F.col("avg_aqi")))
    return out.withColumn("pos", F.row_number().over(w)) if with_position else out


def yearly_deltas(yearly: DataFrame, offset: int = 10) -> DataFrame:
    """Each year with the observed year ``offset`` rows later and the change in mean."""
    w = Window.partitionBy("gisjoin").orderBy("year")
    return (yearly
            .withColumn("to_year", F.lead("year", offset).over(w))
            .withColumn("delta", F.lead("avg_aqi", offset).over(w) - F.col("avg_aqi")))


def previous_year_change(yearly: DataFrame) -> DataFrame:
    """Change of each yearly mean against the county's previous observed year."""
    w = Window.partitionBy("gisjoin").orderBy("year")
    return (yearly.withColumn("prev_year", F.lag("year", 1).over(w))
            .withColumn("change", F.col("avg_aqi") - F.lag("avg_aqi", 1).over(w)))


def largest_positive(deltas: DataFrame, value: Column, order_keys: list[Column],
                     carry: list[str], out_value: str = "rise") -> DataFrame:
    """Per county, the row with the largest strictly positive ``value``.

    Ties go to the row that comes first in ``order_keys``.  A county whose
    values are all null or not positive keeps one row with null ``carry``
    columns and ``0.0``.  The pick is a grouped ``max`` over a struct whose
    first field is the value and whose next fields are the negated order
    keys, so it runs as a hash aggregate on the county partitioning the
    window already produced.
    """
    neg = [(-k).alias(f"_o{i}") for i, k in enumerate(order_keys)]
    cand = F.when(value > 0, F.struct(value.alias("v"), *neg, *[F.col(c) for c in carry]))
    best = deltas.groupBy("gisjoin").agg(F.max(cand).alias("best"))
    return best.select(
        "gisjoin",
        *[F.col("best").getField(c).alias(c) for c in carry],
        F.coalesce(F.col("best.v"), F.lit(0.0)).alias(out_value),
    )


def weekly_max_change(weekly: DataFrame, order: str = "time", direction: str = "rise") -> DataFrame:
    """Largest rise (or drop) between consecutive observed weeks, per county."""
    deltas = weekly_deltas(weekly, 1, order, with_position=True).select(
        "gisjoin", F.col("year").alias("from_year"), F.col("week").alias("from_week"),
        F.col("next_year").alias("to_year"), F.col("next_week").alias("to_week"), "delta", "pos")
    # The earliest pair in the series order wins a tie, for either order.
    keys = [F.col("pos")]
    value = F.col("delta") if direction == "rise" else -F.col("delta")
    return largest_positive(deltas, value, keys, ["from_year", "from_week", "to_year", "to_week"], direction)


def decade_max_rise(yearly: DataFrame, offset: int = 10) -> DataFrame:
    """Largest positive change from a year to the observed year ``offset`` rows later."""
    deltas = yearly_deltas(yearly, offset).select(
        "gisjoin", F.col("year").alias("from_year"), "to_year", "delta")
    return largest_positive(deltas, F.col("delta"), [F.col("from_year")], ["from_year", "to_year"])


def calendar_decade_max_rise(yearly: DataFrame, span: int = 10) -> DataFrame:
    """Largest positive change from year y to year y + span, both observed.

    A range frame holds just the year ``span`` later, so the means are
    computed once and each county-year meets at most one partner.  Counties
    with no pair keep a row.
    """
    later = Window.partitionBy("gisjoin").orderBy("year").rangeBetween(span, span)
    pairs = yearly.select("gisjoin", F.col("year").alias("from_year"), (F.col("year") + span).alias("to_year"),
                          F.when(F.col("gisjoin").isNotNull(), F.max("avg_aqi").over(later) - F.col("avg_aqi")).alias("delta"))
    return largest_positive(pairs, F.col("delta"), [F.col("from_year")], ["from_year", "to_year"])


def trend_slope(yearly: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean against year, each year weighted equally."""
    g = yearly.groupBy("gisjoin").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.covar_pop(F.col("year").cast("double"), "avg_aqi").alias("_cov"),
        F.var_pop(F.col("year").cast("double")).alias("_var"))
    return g.select("gisjoin", "years", "first_year", "last_year",
                    F.when(F.col("years") >= 2, F.col("_cov") / F.col("_var")).alias("slope"))


def rolling_mean(readings: DataFrame, days: int = 7) -> DataFrame:
    """Mean over the readings of the ``days`` calendar days ending on each date.

    Readings are first summed per county and day, so a day weighs by its
    readings, and a range frame over the epoch day skips missing days.
    There is one output row per county and day with readings.
    """
    daily = (readings.groupBy("gisjoin", utc_date("epoch_ms").alias("date"))
             .agg(F.sum(F.col("aqi").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
             .withColumn("_day", F.unix_date("date")))
    w = Window.partitionBy("gisjoin").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("gisjoin", "date",
                        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("avg_aqi_7d"),
                        F.sum("_n").over(w).alias("readings_7d"))
