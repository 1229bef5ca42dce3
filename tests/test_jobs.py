"""The path-based jobs end to end: readings, quarantine, stage and report files."""

import os

from airshed.operators import profiles as profile_ops
from airshed.operators import trends as trend_ops
from airshed.plans import jobs, profiles, ranking, trends


def _lines(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            out += open(os.path.join(folder, f), encoding="utf-8").read().splitlines()
    return out


def test_jobs_write_every_output(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    raw, feats = f"{d}/aqi_raw.parquet", f"{d}/county_features.parquet"
    wd = jobs.weekday_profile_job(spark, raw, str(tmp_path / "wd"))
    assert sorted(map(tuple, wd.collect())) == sorted(map(tuple, profiles.weekday_profile(spark, d).collect()))
    assert _lines(tmp_path / "wd" / "report")[0].startswith("FRIDAY\t")
    assert (tmp_path / "wd" / "quarantine").exists()
    ne = jobs.named_extremes_job(spark, raw, feats, str(tmp_path / "ne"))
    assert sorted(map(tuple, ne.collect())) == sorted(map(tuple, ranking.named_extremes(spark, d).collect()))
    assert len(_lines(tmp_path / "ne" / "report")) == ne.count()
    wr = jobs.weekly_max_rise_job(spark, raw, str(tmp_path / "ws"), str(tmp_path / "wr"))
    assert sorted(map(tuple, wr.collect())) == sorted(map(tuple, trends.weekly_max_rise(spark, d).collect()))
    lines = _lines(tmp_path / "wr" / "report")
    assert lines == sorted(lines) and len(lines) == wr.count()
    dr = jobs.decade_max_rise_job(spark, raw, str(tmp_path / "ys"), str(tmp_path / "dr"))
    assert sorted(map(tuple, dr.collect())) == sorted(map(tuple, trends.decade_max_rise(spark, d).collect()))
    assert _lines(tmp_path / "ys")[0].count(",\t") == 1


def test_six_questions_from_csv_lines(spark, data_root, tmp_path):
    """The stored readings answer each question as the single functions do."""
    d = f"{data_root}/odd"
    out = str(tmp_path / "six")
    for _ in range(2):  # a rerun replaces what the first run wrote
        found = jobs.six_questions_job(spark, f"{d}/aqi_csv_lines.parquet", f"{d}/county_features.parquet", out).collect()
    readings = jobs.stored_readings(spark, f"{out}/readings")
    rows = {q: {(r["item"], r["value"]) for r in found if r["question"] == q} for q in {r["question"] for r in found}}
    assert rows["weekday"] == set(map(tuple, profile_ops.weekday_profile(readings).collect()))
    assert rows["month"] == set(map(tuple, profile_ops.month_profile(readings).collect()))
    weekly = trend_ops.weekly_max_change(trend_ops.weekly_means(readings)).select("gisjoin", "rise")
    assert rows["weekly_rise"] == set(map(tuple, weekly.collect()))
    decade = trend_ops.decade_max_rise(trend_ops.yearly_means(readings)).select("gisjoin", "rise")
    assert rows["decade_rise"] == set(map(tuple, decade.collect()))
    assert all(r["state"] is not None for r in found if r["question"] in ("lowest", "highest"))
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() > 0 and rejected.where("reason is null").count() == 0
    for part in ("weekday", "month", "extremes", "weekly", "decade"):
        assert _lines(os.path.join(out, part, "report"))
