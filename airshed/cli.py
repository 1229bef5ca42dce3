"""Command-line entry points: ``python -m airshed <job> ...``.

Paths may be local or on any file system Spark can reach.  The session's
master, memory and checkpoint folder come from ``spark-submit`` or the
environment; nothing here hard-codes a cluster setting.
"""

from __future__ import annotations

import argparse
import datetime as dt

from airshed.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="airshed")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, *args, **opts):
        s = sub.add_parser(name)
        for a in args:
            s.add_argument(a)
        for o, default in opts.items():
            s.add_argument(f"--{o.replace('_', '-')}", default=default, type=type(default) if default is not None else str)
        return s

    job("clean-readings", "raw", "out", quarantine=None)
    job("clean-readings-strict", "raw", "out")
    job("repair-readings", "raw", "out", "quarantine")
    job("reconcile-feeds", "raw", "lines", "out")
    job("store-exports", "raw", "store")
    job("withdraw-export", "store", "source_file", "out")
    job("daily-summaries", "raw", "out")
    job("period-quantiles", "summaries", "out", first="2020-01-01", last="2020-12-31")
    job("clean-json-exports", "exports", "out", "quarantine")
    job("clean-locations", "features", "out")
    job("clean-location-exports", "exports", "out")
    job("upsert-locations", "features", "table")
    job("readings-by-year", "raw", "out")
    job("weekday-profile", "raw", "out")
    job("month-profile", "raw", "out")
    job("named-extremes", "raw", "features", "out", year=2020, k=10)
    job("weekly-max-rise", "raw", "stage", "out", week_rule="us", year_basis="week", order="time")
    job("decade-max-rise", "raw", "stage", "out", offset=10)
    job("six-questions", "lines", "features", "out")
    job("answer-weekday-profile", "readings", "out")
    job("answer-month-profile", "readings", "out")
    job("answer-extremes", "readings", "features", "out", year=2020, k=10)
    job("answer-weekly-rise", "readings", "out")
    job("answer-decade-rise", "readings", "out")
    job("weekly-forecast", "tables_dir", "model", "out")
    job("stream-readings", "landing", "out", "checkpoint", files_per_batch=1000)
    job("stream-yearly-means", "landing", "table", "checkpoint", files_per_batch=1000)
    job("stream-daily-means", "landing", "out", "checkpoint", files_per_batch=1000)
    job("stream-first-alerts", "landing", "out", "checkpoint", files_per_batch=1000)
    a = p.parse_args(argv)

    spark = build_session(app=f"airshed-{a.job}")
    from airshed.plans import health, ingest, jobs, models, quality
    from airshed.sources.withdrawals import ExportStore
    from airshed.streaming import jobs as stream_jobs
    from airshed.streaming.sources import export_stream

    if a.job == "clean-readings":
        ingest.clean_readings_job(spark, a.raw, a.out, a.quarantine)
    elif a.job == "clean-readings-strict":
        ingest.clean_readings_strict_job(spark, a.raw, a.out)
    elif a.job == "repair-readings":
        ingest.repair_readings_job(spark, a.raw, a.out, a.quarantine)
    elif a.job == "reconcile-feeds":
        quality.reconcile_feeds_job(spark, a.raw, a.lines, a.out)
    elif a.job == "store-exports":
        quality.store_exports_job(spark, a.raw, a.store)
    elif a.job == "withdraw-export":
        ExportStore(spark, a.store).withdraw([a.source_file]).write.mode("overwrite").parquet(a.out)
    elif a.job == "daily-summaries":
        health.daily_summaries_job(spark, a.raw, a.out)
    elif a.job == "period-quantiles":
        first, last = (dt.date.fromisoformat(d) for d in (a.first, a.last))
        health.answer_period(spark.read.parquet(a.summaries), first, last).write.mode("overwrite").parquet(a.out)
    elif a.job == "clean-json-exports":
        ingest.clean_json_exports_job(spark, a.exports, a.out, a.quarantine)
    elif a.job == "clean-locations":
        ingest.clean_locations_job(spark, a.features, a.out)
    elif a.job == "clean-location-exports":
        ingest.clean_location_exports_job(spark, a.exports, a.out)
    elif a.job == "upsert-locations":
        ingest.upsert_locations(spark, spark.read.parquet(a.features).select("GISJOIN", "properties", "source_file"),
                                a.table)
    elif a.job == "readings-by-year":
        ingest.readings_by_year_job(spark, a.raw, a.out)
    elif a.job == "weekday-profile":
        jobs.weekday_profile_job(spark, a.raw, a.out)
    elif a.job == "month-profile":
        jobs.month_profile_job(spark, a.raw, a.out)
    elif a.job == "named-extremes":
        jobs.named_extremes_job(spark, a.raw, a.features, a.out, a.year, a.k)
    elif a.job == "weekly-max-rise":
        jobs.weekly_max_rise_job(spark, a.raw, a.stage, a.out, a.week_rule, a.year_basis, a.order)
    elif a.job == "decade-max-rise":
        jobs.decade_max_rise_job(spark, a.raw, a.stage, a.out, a.offset)
    elif a.job == "six-questions":
        jobs.six_questions_job(spark, a.lines, a.features, a.out).write.mode("overwrite").parquet(f"{a.out}/answers")
    elif a.job == "answer-weekday-profile":
        jobs.answer_weekday_profile(jobs.stored_readings(spark, a.readings), a.out)
    elif a.job == "answer-month-profile":
        jobs.answer_month_profile(jobs.stored_readings(spark, a.readings), a.out)
    elif a.job == "answer-extremes":
        jobs.answer_extremes(jobs.stored_readings(spark, a.readings), jobs.county_names(spark, a.features), a.out, a.year, a.k)
    elif a.job == "answer-weekly-rise":
        jobs.answer_weekly_rise(jobs.stored_readings(spark, a.readings), f"{a.out}/stage", a.out)
    elif a.job == "answer-decade-rise":
        jobs.answer_decade_rise(jobs.stored_readings(spark, a.readings), f"{a.out}/stage", a.out)
    elif a.job == "weekly-forecast":
        models.weekly_forecast_job(spark, a.tables_dir, a.model).write.mode("overwrite").parquet(a.out)
    elif a.job == "stream-readings":
        stream_jobs.clean_readings_stream(export_stream(spark, a.landing, a.files_per_batch),
                                          f"{a.out}/readings", f"{a.out}/quarantine", a.checkpoint, True)
    elif a.job == "stream-yearly-means":
        stream_jobs.yearly_means_stream(export_stream(spark, a.landing, a.files_per_batch), a.table, a.checkpoint)
    elif a.job == "stream-daily-means":
        stream_jobs.daily_means_watermark_stream(export_stream(spark, a.landing, a.files_per_batch), a.out,
                                                 a.checkpoint)
    elif a.job == "stream-first-alerts":
        stream_jobs.first_alerts_stream(export_stream(spark, a.landing, a.files_per_batch), a.out, a.checkpoint)


if __name__ == "__main__":
    main()
