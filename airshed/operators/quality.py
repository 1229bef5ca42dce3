"""Data-quality views of the feed: repeats, late files, coverage and unmatched codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import MS_PER_DAY, utc_date
from airshed.operators.joins import join_dimension


def duplicate_readings(typed: DataFrame) -> DataFrame:
    """Readings (gisjoin, epoch_ms, aqi) that occur more than once, with copies and files.

    ``typed`` holds valid readings with their ``source_file``.
    """
    reading = ["gisjoin", "epoch_ms", "aqi"]
    # One shuffle brings all copies together, and both counts follow it. A set of file names for each reading
    # would make Spark sort all readings, twice and mostly on disk.
    by_file = typed.repartition(*reading).groupBy(*reading, "source_file").agg(F.count(F.lit(1)).alias("copies"))
    return (by_file.groupBy(*reading).agg(F.sum("copies").alias("copies"), F.count("source_file").alias("files"))
            .where(F.col("copies") > 1))


def name_collisions(locations: DataFrame) -> DataFrame:
    """County names used by two or more codes, compared exactly."""
    return (locations.where(F.col("county").isNotNull()).groupBy("county")
            .agg(F.countDistinct("gisjoin").alias("counties"), F.countDistinct("state").alias("states"))
            .where(F.col("counties") >= 2))


def file_month_start_ms(source_file):
    """Epoch ms of the first day of the month named by ``.<yyyy-mm>.raw_data.json``."""
    ym = F.regexp_extract(source_file, r"\.([0-9]{4}-[0-9]{2})\.raw_data\.json$", 1)
    return F.unix_date(F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")).cast("bigint") * F.lit(MS_PER_DAY)


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Per file, the valid readings dated before the file's own month.

    ``typed`` holds valid readings with ``source_file`` and ``file_time``.
    """
    late = typed.where(F.col("epoch_ms") < file_month_start_ms(F.col("source_file")))
    g = late.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("late_rows"), F.min("epoch_ms").alias("oldest_epoch_ms"))
    lag_ms = F.unix_millis(F.col("file_time")) - F.col("oldest_epoch_ms")
    return g.select("source_file", "file_time", "late_rows", "oldest_epoch_ms",
                    F.floor(lag_ms / F.lit(MS_PER_DAY)).cast("bigint").alias("max_lag_days"))


def file_ingest_summary(classified: DataFrame) -> DataFrame:
    """Per export file: rows, valid and rejected rows, and the epoch range of valid rows."""
    valid = F.col("reason").isNull()
    return classified.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count(F.when(~valid, 1)).alias("rejected_rows"),
        F.min(F.when(valid, F.col("epoch_ms"))).alias("min_epoch_ms"),
        F.max(F.when(valid, F.col("epoch_ms"))).alias("max_epoch_ms"))


def county_coverage(readings: DataFrame, feature_codes: DataFrame) -> DataFrame:
    """Coverage per code seen in the readings or the features.

    Readings are reduced to one row per (code, year) and then per code
    before the outer join, so the join sees one small row per code.
    """
    d = readings.withColumn("date", utc_date("epoch_ms"))
    per_year = d.groupBy("gisjoin", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    per_code = per_year.groupBy("gisjoin").agg(
        F.sum("n").alias("readings"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("years"))
    codes = feature_codes.select("gisjoin").distinct().withColumn("in_features", F.lit(True))
    j = per_code.join(codes, "gisjoin", "full_outer")
    return j.select(
        "gisjoin",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "first_date", "last_date",
        F.coalesce("years", F.lit(0)).cast("int").alias("years"),
        (F.year("last_date") - F.year("first_date") + 1 - F.col("years")).cast("int").alias("missing_years"),
        F.coalesce("in_features", F.lit(False)).alias("in_features"))


def unknown_codes(readings: DataFrame, feature_codes: DataFrame) -> DataFrame:
    """Reading codes with no exact feature match, with volume and epoch range."""
    unmatched = join_dimension(readings, feature_codes.select("gisjoin").distinct(), "gisjoin", "left_anti")
    return unmatched.groupBy("gisjoin").agg(
        F.count(F.lit(1)).alias("readings"), F.min("epoch_ms").alias("first_epoch_ms"),
        F.max("epoch_ms").alias("last_epoch_ms"))


def counties_without_readings(dim: DataFrame, readings: DataFrame) -> DataFrame:
    """Dimension counties that no valid reading names exactly."""
    seen = readings.select("gisjoin").distinct()
    return dim.select("gisjoin", "state", "county").join(seen, "gisjoin", "left_anti")


def first_deliveries(typed: DataFrame) -> DataFrame:
    """Each distinct reading once, with the file that delivered it first.

    ``typed`` holds valid readings with ``source_file`` and ``file_time``. Copies are merged before
    the shuffle, so a reading that is repeated very often costs no more than any other.
    """
    return (typed.groupBy("gisjoin", "epoch_ms", "aqi").agg(F.min(F.struct("file_time", "source_file")).alias("first"))
            .select("gisjoin", "epoch_ms", "aqi", "first.source_file", "first.file_time"))


def published_mean_revisions(readings: DataFrame) -> DataFrame:
    """How late deliveries moved each county's yearly mean. ``readings`` has file_time.

    A year's mean is published on 1 February of the next one, at 00:00 UTC, from the files there by then.
    """
    year = F.year(utc_date("epoch_ms"))
    published = F.unix_date(F.make_date(F.col("year") + 1, F.lit(2), F.lit(1))).cast("bigint") * 86_400_000_000
    timely = F.when(F.unix_micros("file_time") < published, F.col("aqi"))
    return (readings.withColumn("year", year).groupBy("gisjoin", "year")
            .agg(F.avg(timely).alias("published_aqi"), F.count(timely).alias("published_readings"),
                 F.avg("aqi").alias("avg_aqi"), F.count("aqi").alias("readings"))
            .withColumn("revision", F.col("avg_aqi") - F.col("published_aqi")))


def compare_feeds(raw: DataFrame, csv: DataFrame) -> DataFrame:
    """Each different reading with its number of copies in both feeds: ``in_raw`` and ``in_csv``.

    Both feeds are counted in one aggregate, so copies are added up before the shuffle and nothing is joined.
    """
    feed = lambda rows, one, other: rows.select("gisjoin", "aqi", "epoch_ms", F.lit(one).alias("in_raw"), F.lit(other).alias("in_csv"))
    return (feed(raw, 1, 0).union(feed(csv, 0, 1)).groupBy("gisjoin", "aqi", "epoch_ms")
            .agg(F.sum("in_raw").alias("in_raw"), F.sum("in_csv").alias("in_csv")))


def unmatched(compared: DataFrame) -> DataFrame:
    """Readings that one feed has more often, with that feed and the number of copies too many."""
    more = F.col("in_raw") - F.col("in_csv")
    return compared.where(more != 0).select("gisjoin", "aqi", "epoch_ms", F.when(more > 0, "raw").otherwise("csv").alias("feed"), F.abs(more).alias("copies"))


def reconciliation(compared: DataFrame) -> DataFrame:
    """Matched and unmatched copies per county and UTC year."""
    both = F.least("in_raw", "in_csv")
    return (compared.groupBy("gisjoin", F.year(utc_date("epoch_ms")).alias("year"))
            .agg(F.sum(both).alias("matched"), F.sum(F.col("in_raw") - both).alias("only_raw"), F.sum(F.col("in_csv") - both).alias("only_csv")))
