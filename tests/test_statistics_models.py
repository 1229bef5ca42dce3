"""Statistics and models checked against brute force or their stated bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import statistics
from airshed.plans import models, statistics as stat_plans, trends
from airshed.plans.inputs import readings as plan_readings
from tests.helpers import ms, readings


def brute_clip(values):
    vals = list(values)
    rounds = 0
    while True:
        rounds += 1
        n, s1, s2 = len(vals), sum(vals), sum(v * v for v in vals)
        keep = [v for v in vals if (n * v - s1) ** 2 <= 9 * (n * s2 - s1 * s1)]
        if len(keep) == len(vals):
            return s1 / n, n, rounds
        vals = keep


def test_robust_mean_hand_cases(spark):
    rows = [("A", 5, ms(2020, 1, d)) for d in range(1, 10)] + [("A", 500, ms(2020, 2, 1))]  # nine equal, one far
    rows += [("B", v, ms(2020, 1, 1)) for v in [10] * 30 + [200]]
    rows += [("C", 7, ms(2020, 1, 1))]
    rows += [("D", 0, ms(2020, 1, d)) for d in range(1, 10)] + [("D", 10, ms(2020, 1, 10))]  # exactly 3 sigma
    got = {r["gisjoin"]: r for r in statistics.robust_county_year_mean(readings(spark, rows)).collect()}
    for g in "ABCD":
        vals = [v for k, v, _ in rows if k == g]
        mean, kept, rounds = brute_clip(vals)
        assert (got[g]["kept"], got[g]["removed"], got[g]["rounds"]) == (kept, len(vals) - kept, rounds), g
        assert got[g]["robust_mean"] == pytest.approx(mean, rel=1e-12)
    assert got["C"]["rounds"] == 1 and got["D"]["removed"] == 0


def test_robust_mean_matches_brute_force_on_data(spark, data_root):
    d = f"{data_root}/odd"
    r = plan_readings(spark, d).withColumn("year", F.year(F.date_from_unix_date(
        F.floor(F.col("epoch_ms") / 86400000).cast("int"))))
    got = {(x["gisjoin"], x["year"]): x for x in stat_plans.robust_county_year_mean(spark, d).collect()}
    groups = {}
    for x in r.collect():
        groups.setdefault((x["gisjoin"], x["year"]), []).append(x["aqi"])
    assert set(got) == set(groups)
    for key, vals in groups.items():
        mean, kept, rounds = brute_clip(vals)
        g = got[key]
        assert (g["kept"], g["rounds"]) == (kept, rounds), key
        assert math.isclose(g["robust_mean"], mean, rel_tol=1e-12)


def _rank_ok(values, v, q, n):
    s = sorted(values)
    return any(abs((i + 1) - q * n) <= 0.01 * n + 1 for i, x in enumerate(s) if x == v)


def test_sketch_quantiles_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.001"
    r = plan_readings(spark, d).withColumn("year", F.year(F.date_from_unix_date(
        F.floor(F.col("epoch_ms") / 86400000).cast("int"))))
    groups = {}
    for x in r.collect():
        groups.setdefault((x["gisjoin"], x["year"]), []).append(x["aqi"])
    for x in stat_plans.approx_county_year_median(spark, d).collect():
        vals = groups[(x["gisjoin"], x["year"])]
        assert x["readings"] == len(vals)
        assert _rank_ok(vals, x["approx_median"], 0.5, len(vals))


def test_state_quantiles_and_distinct_days(spark, data_root):
    d = f"{data_root}/sf0.01"
    from airshed.plans.inputs import named_readings
    nr = named_readings(spark, d).withColumn("date", F.date_from_unix_date(
        F.floor(F.col("epoch_ms") / 86400000).cast("int"))).withColumn("year", F.year("date"))
    vals, days = {}, {}
    for x in nr.select("state", "year", "aqi", "gisjoin", "date").collect():
        vals.setdefault((x["state"], x["year"]), []).append(x["aqi"])
        days.setdefault((x["state"], x["year"]), set()).add((x["gisjoin"], x["date"]))
    for x in stat_plans.approx_state_quantiles(spark, d).collect():
        v = vals[(x["state"], x["year"])]
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, x[c], q, len(v)), (x, c)
    for x in stat_plans.approx_distinct_county_days(spark, d).collect():
        exact = len(days[(x["state"], x["year"])])
        assert abs(x["county_days"] - exact) <= 0.05 * exact


def test_clusters_are_a_fixed_point(spark, data_root):
    d = f"{data_root}/sf0.01"
    from airshed.operators import models as M
    prof = {r["gisjoin"]: np.array([r[c] for c in M.MONTH_COLS])
            for r in M.seasonal_profiles(plan_readings(spark, d)).collect()}
    got = {r["gisjoin"]: r["cluster"] for r in models.county_profile_clusters(spark, d).collect()}
    assert set(got) == set(prof) and set(got.values()) == set(range(5))
    cents = {c: np.mean([prof[g] for g in got if got[g] == c], axis=0) for c in range(5)}
    for g, c in got.items():
        own = np.linalg.norm(prof[g] - cents[c])
        assert all(own <= np.linalg.norm(prof[g] - cents[o]) + 1e-9 for o in range(5))


def test_forecast_beats_last_week(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    pred = models.weekly_forecast_job(spark, d, str(tmp_path / "model"))
    from pyspark.sql import Window
    wk = trends.weekly_means(spark, d)
    base = wk.withColumn("prev", F.lag("avg_aqi").over(Window.partitionBy("gisjoin").orderBy("year", "week")))
    targets = base.where((F.col("year") == 2022) & F.col("prev").isNotNull())
    j = targets.join(pred, ["gisjoin", "year", "week"], "left")
    row = j.select(F.count("predicted").alias("n"), F.count("*").alias("all"),
                   F.avg(F.abs(F.col("predicted") - F.col("avg_aqi"))).alias("mae"),
                   F.avg(F.abs(F.col("prev") - F.col("avg_aqi"))).alias("base")).first()
    assert row["n"] == row["all"] == pred.count()
    assert row["mae"] <= 0.95 * row["base"]
    assert (tmp_path / "model").exists()
