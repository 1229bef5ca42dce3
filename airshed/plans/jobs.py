"""End-to-end batch jobs over paths, as a data team schedules them.

Readings are cleaned once into a stored table, with the rejected rows beside it. Each question is
then answered from that table alone: ``answer_*`` functions take stored readings, save the stage
that the question has, and write its report. The ``*_job`` functions do both steps in one call.
Every output is replaced on a rerun.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import cleaning, profiles, ranking, trends
from airshed.plans import reports
from airshed.plans.ingest import clean_csv_lines_job, clean_readings_job
from airshed.session import work_dir
from airshed.sources import files, tables


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings that a cleaning job has written."""
    return spark.read.schema(schemas.READINGS).parquet(path)


# ---- one question each, from stored readings ---------------------------------

def answer_weekday_profile(readings: DataFrame, out_dir: str) -> DataFrame:
    """Mean AQI per weekday; writes ``report`` lines."""
    return _profile(profiles.weekday_profile(readings), "weekday", out_dir)


def answer_month_profile(readings: DataFrame, out_dir: str) -> DataFrame:
    """Mean AQI per month of the year; writes ``report`` lines."""
    return _profile(profiles.month_profile(readings), "month", out_dir)


def _profile(profile: DataFrame, label: str, out_dir: str) -> DataFrame:
    stored = _stored(profile, f"{out_dir}/answer")
    files.write_report(reports.profile_lines(stored, label, label), f"{out_dir}/report", ["line_no"])
    return stored.orderBy(label)


def _stored(answer: DataFrame, path: str) -> DataFrame:
    """Writes an answer, so that its report and its readers don't compute it again."""
    answer.write.mode("overwrite").parquet(path)
    return answer.sparkSession.read.schema(answer.schema).parquet(path)


def answer_extremes(readings: DataFrame, dim: DataFrame, out_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    """Cleanest and most polluted counties of a year; names are added to the saved ``stage``."""
    spark = readings.sparkSession
    files.write_extremes_stage(ranking.extremes(ranking.county_year_mean(readings, year), k), f"{out_dir}/stage")
    named = ranking.named_extremes(files.read_extremes_stage(spark, f"{out_dir}/stage").drop("line_no"), dim)
    files.write_report(reports.extremes_lines(named), f"{out_dir}/report", ["line_no"])
    return named


def answer_weekly_rise(readings: DataFrame, stage_dir: str, out_dir: str,
                       week_rule: str = "us", year_basis: str = "week", order: str = "time") -> DataFrame:
    """Largest weekly rise per county through a saved weekly stage."""
    files.write_stage(files.weekly_stage_lines(trends.weekly_means(readings, week_rule, year_basis)), stage_dir)
    rise = trends.weekly_max_change(files.read_weekly_stage(readings.sparkSession, stage_dir), order, "rise")
    files.write_report(reports.rise_lines(rise, "weekly", reports.WEEKLY_PERIODS), f"{out_dir}/report", ["gisjoin"])
    return rise


def answer_decade_rise(readings: DataFrame, stage_dir: str, out_dir: str, offset: int = 10) -> DataFrame:
    """Largest rise over ``offset`` observed years per county through a saved yearly stage."""
    files.write_stage(files.yearly_stage_lines(trends.yearly_means(readings)), stage_dir)
    rise = trends.decade_max_rise(files.read_yearly_stage(readings.sparkSession, stage_dir), offset)
    files.write_report(reports.rise_lines(rise, "decade", reports.DECADE_PERIODS), f"{out_dir}/report", ["gisjoin"])
    return rise


# ---- cleaning and one question in one call ------------------------------------

def _cleaned(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    return clean_readings_job(spark, raw_path, f"{out_dir}/readings", f"{out_dir}/quarantine")


def county_names(spark: SparkSession, features_path: str) -> DataFrame:
    """One row per county code with its state and names."""
    return cleaning.county_dimension(spark.read.parquet(features_path).select("GISJOIN", "properties", "source_file"))


def weekday_profile_job(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    return answer_weekday_profile(_cleaned(spark, raw_path, out_dir), out_dir)


def month_profile_job(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    return answer_month_profile(_cleaned(spark, raw_path, out_dir), out_dir)


def named_extremes_job(spark: SparkSession, raw_path: str, features_path: str, out_dir: str,
                       year: int = 2020, k: int = 10) -> DataFrame:
    return answer_extremes(_cleaned(spark, raw_path, out_dir), county_names(spark, features_path), out_dir, year, k)


def weekly_max_rise_job(spark: SparkSession, raw_path: str, stage_dir: str, out_dir: str,
                        week_rule: str = "us", year_basis: str = "week", order: str = "time") -> DataFrame:
    return answer_weekly_rise(_cleaned(spark, raw_path, out_dir), stage_dir, out_dir, week_rule, year_basis, order)


def decade_max_rise_job(spark: SparkSession, raw_path: str, stage_dir: str, out_dir: str,
                        offset: int = 10) -> DataFrame:
    return answer_decade_rise(_cleaned(spark, raw_path, out_dir), stage_dir, out_dir, offset)


# ---- all questions ------------------------------------------------------------

_ANSWER = {"question": "string", "item": "string", "state": "string", "county": "string", "from_year": "int",
           "from_week": "int", "to_year": "int", "to_week": "int", "value": "double"}


def _answer(rows: DataFrame, question, item: str, value: str) -> DataFrame:
    """Rows of one question in the common layout; columns that it doesn't have are null."""
    given = {"question": question, "item": F.col(item), "value": F.col(value)}
    return rows.select(*[given.get(c, F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in _ANSWER.items()])


def six_questions_job(spark: SparkSession, lines_path: str, features_path: str, out_dir: str) -> DataFrame:
    """Cleans CSV reading lines once, then answers every question from the stored readings.

    One row per question and item: ``weekday``, ``month``, ``lowest``, ``highest``, ``weekly_rise``
    and ``decade_rise``. Stages and reports are in a folder for each question.
    """
    readings = clean_csv_lines_job(spark, lines_path, f"{out_dir}/readings", f"{out_dir}/quarantine")
    answers = [
        _answer(answer_weekday_profile(readings, f"{out_dir}/weekday"), F.lit("weekday"), "weekday", "avg_aqi"),
        _answer(answer_month_profile(readings, f"{out_dir}/month"), F.lit("month"), "month", "avg_aqi"),
        _answer(answer_extremes(readings, county_names(spark, features_path), f"{out_dir}/extremes"), F.col("side"), "gisjoin", "avg_aqi"),
        _answer(answer_weekly_rise(readings, f"{out_dir}/weekly/stage", f"{out_dir}/weekly"), F.lit("weekly_rise"), "gisjoin", "rise"),
        _answer(answer_decade_rise(readings, f"{out_dir}/decade/stage", f"{out_dir}/decade"), F.lit("decade_rise"), "gisjoin", "rise"),
    ]
    return reduce(DataFrame.unionByName, answers)


# ---- the jobs over a data folder, with outputs in a fresh folder ---------------

def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_profile_job(spark, tables.table_path(tables_dir, "aqi_raw"), work_dir(spark, "weekday_profile"))


def month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_profile_job(spark, tables.table_path(tables_dir, "aqi_raw"), work_dir(spark, "month_profile"))


def named_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_extremes_job(spark, tables.table_path(tables_dir, "aqi_raw"),
                              tables.table_path(tables_dir, "county_features"), work_dir(spark, "named_extremes"))


def weekly_max_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "weekly_max_rise")
    return weekly_max_rise_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/stage", out)


def decade_max_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "decade_max_rise")
    return decade_max_rise_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/stage", out)


def six_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return six_questions_job(spark, tables.table_path(tables_dir, "aqi_csv_lines"),
                             tables.table_path(tables_dir, "county_features"), work_dir(spark, "six_questions"))
