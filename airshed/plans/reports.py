"""Saved stages and text reports in the layouts the batch jobs exchange.

* Profiles: ``LABEL<TAB>mean``, in ascending label order.
* Extremes: ``mean state county `` with a trailing space and no key, in
  (gisjoin, side) order.
* Rises: ``gisjoin<TAB>periods : rise``, in gisjoin order; periods are
  empty when the county had no rise.

Means print as the shortest decimal that reads back as the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.formatting import shortest_decimal
from airshed.plans import profiles, ranking, trends
from airshed.session import work_dir
from airshed.sources import files


def profile_lines(profile: DataFrame, label: str, report: str) -> DataFrame:
    """Numbered ``LABEL<TAB>mean`` lines; a profile has at most 12 rows."""
    w = Window.orderBy(label)
    return profile.select(
        F.lit(report).alias("report"), F.row_number().over(w).cast("int").alias("line_no"),
        F.concat(F.col(label), F.lit("\t"), shortest_decimal("avg_aqi")).alias("line"))


def extremes_lines(named: DataFrame) -> DataFrame:
    """Numbered ``mean state county `` lines, at most 2k rows."""
    w = Window.orderBy("gisjoin", "side")
    return named.select(
        F.row_number().over(w).cast("int").alias("line_no"), "side", "gisjoin",
        F.concat(F.col("avg_aqi").cast("string"), F.lit(" "), F.coalesce("state", F.lit("")), F.lit(" "),
                 F.coalesce("county", F.lit("")), F.lit(" ")).alias("line"))


def _periods(*cols: str):
    present = F.col(cols[0]).isNotNull()
    return F.when(present, F.concat_ws(",", *[F.col(c).cast("string") for c in cols])).otherwise(F.lit(""))


def rise_lines(rise: DataFrame, report: str, periods: tuple[str, ...]) -> DataFrame:
    return rise.select(
        F.lit(report).alias("report"), "gisjoin",
        F.concat(F.col("gisjoin"), F.lit("\t"), _periods(*periods), F.lit(" : "),
                 shortest_decimal("rise")).alias("line"))


WEEKLY_PERIODS = ("from_year", "from_week", "to_year", "to_week")
DECADE_PERIODS = ("from_year", "to_year")


# ---- jobs that write ------------------------------------------------------

def write_profile_reports(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """The weekday and month profiles as text reports; returns their lines."""
    return _written(profile_lines(profiles.weekday_profile(spark, tables_dir), "weekday", "weekday").unionByName(
        profile_lines(profiles.month_profile(spark, tables_dir), "month", "month")), out_path, ["line_no"])


def write_extremes_report(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """The named extremes of 2020 as a text report; returns its lines."""
    return _written(extremes_lines(ranking.named_extremes(spark, tables_dir)), out_path, ["line_no"])


def write_rise_reports(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """The largest weekly and decade rises as text reports; returns their lines."""
    return _written(rise_lines(trends.weekly_max_rise(spark, tables_dir), "weekly", WEEKLY_PERIODS).unionByName(
        rise_lines(trends.decade_max_rise(spark, tables_dir), "decade", DECADE_PERIODS)), out_path, ["gisjoin"])


def _written(lines: DataFrame, out_path: str, order: list[str]) -> DataFrame:
    """Writes lines as text, one folder per report if there are several. They are computed once and stored beside it."""
    lines.write.mode("overwrite").parquet(f"{out_path}/lines")
    stored = lines.sparkSession.read.schema(lines.schema).parquet(f"{out_path}/lines")
    if "report" not in lines.columns:
        files.write_report(stored, f"{out_path}/report", order)
        return stored
    for r in stored.select("report").distinct().collect():
        files.write_report(stored.where(F.col("report") == r.report), f"{out_path}/{r.report}", order)
    return stored


# ---- results over a data folder -------------------------------------------

def profile_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_profile_reports(spark, tables_dir, work_dir(spark, "profile_reports"))


def extremes_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_extremes_report(spark, tables_dir, work_dir(spark, "extremes_report"))


def rise_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_rise_reports(spark, tables_dir, work_dir(spark, "rise_reports"))


def yearly_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "yearly_stage")
    files.write_stage(files.yearly_stage_lines(trends.yearly_means(spark, tables_dir)), out + "/stage")
    return files.read_yearly_stage(spark, out + "/stage")


def extremes_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extremes of 2020 through their text stage, which the naming step reads."""
    out = work_dir(spark, "extremes_stage")
    files.write_extremes_stage(ranking.county_extremes(spark, tables_dir), out + "/stage")
    return files.read_extremes_stage(spark, out + "/stage")


def weekly_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "weekly_stage")
    files.write_stage(files.weekly_stage_lines(trends.weekly_means(spark, tables_dir)), out + "/stage")
    return files.read_weekly_stage(spark, out + "/stage")
