"""Worked examples for boundaries, ties and series rules."""

import pytest

from airshed.operators import profiles, ranking, trends
from tests.helpers import ms, readings


def test_calendar_means_and_year_boundary(spark):
    r = readings(spark, [("A", 10, ms(2020, 1, 1)), ("A", 21, ms(2020, 1, 8)),
                         ("B", 40, ms(2020, 2, 1)), ("B", 7, 1577836799999)])
    assert [tuple(x) for x in profiles.weekday_profile(r).collect()] == [
        ("SATURDAY", 40.0), ("TUESDAY", 7.0), ("WEDNESDAY", 15.5)]
    assert [tuple(x) for x in profiles.month_profile(r).collect()] == [
        ("DECEMBER", 7.0), ("FEBRUARY", 40.0), ("JANUARY", 15.5)]
    assert sorted(tuple(x) for x in ranking.county_year_mean(r, 2020).collect()) == [("A", 15), ("B", 40)]


def test_truncation_toward_zero(spark):
    r = readings(spark, [("A", -3, ms(2020, 5, 1)), ("A", -4, ms(2020, 5, 2))])
    assert ranking.county_year_mean(r).first()["avg_aqi"] == -3


def twelve(spark, n=12):
    return readings(spark, [(f"C{i:02d}", 5, ms(2020, 6, 1)) for i in range(1, n + 1)])


def test_ties_and_extremes(spark):
    means = ranking.county_year_mean(twelve(spark))
    lo = [r["gisjoin"] for r in ranking.lowest(means).collect()]
    hi = [r["gisjoin"] for r in ranking.highest(means).collect()]
    assert lo == [f"C{i:02d}" for i in range(1, 11)]
    assert sorted(hi) == [f"C{i:02d}" for i in range(3, 13)]
    assert ranking.extremes(means).count() == 20


def test_join_after_ranking_drops_missing(spark):
    means = ranking.county_year_mean(twelve(spark))
    dim = spark.createDataFrame([(f"C{i:02d}", "S", f"N{i}") for i in range(2, 13)],
                                "gisjoin string, state string, county string")
    named = ranking.named_extremes(ranking.extremes(means), dim)
    assert named.count() == 19
    assert "C11" not in [r["gisjoin"] for r in named.where("side = 'lowest'").collect()]


def test_fewer_counties_than_k(spark):
    means = ranking.county_year_mean(twelve(spark, 3))
    assert ranking.extremes(means).count() == 6


def test_week_order_time_versus_text(spark):
    r = readings(spark, [("A", 10, ms(2020, 1, 1)), ("A", 50, ms(2020, 1, 8)), ("A", 20, ms(2020, 3, 4))])
    weekly = trends.weekly_means(r)
    t = trends.weekly_max_change(weekly, "time").first()
    assert (t["from_year"], t["from_week"], t["to_year"], t["to_week"], t["rise"]) == (2020, 1, 2020, 2, 40.0)
    x = trends.weekly_max_change(weekly, "text").first()
    assert (x["from_week"], x["to_week"], x["rise"]) == (10, 2, 30.0)


def test_year_basis_and_no_rise(spark):
    r = readings(spark, [("A", 10, ms(2019, 1, 1)), ("A", 90, ms(2019, 12, 31)), ("A", 30, ms(2020, 1, 1))])
    wk = {(x["year"], x["week"]): x["avg_aqi"] for x in trends.weekly_means(r, "us", "week").collect()}
    assert wk == {(2019, 1): 10.0, (2020, 1): 60.0}
    cal = {(x["year"], x["week"]): x["avg_aqi"] for x in trends.weekly_means(r, "us", "calendar").collect()}
    assert cal == {(2019, 1): 50.0, (2020, 1): 30.0}
    assert trends.weekly_max_change(trends.weekly_means(r), "time").first()["rise"] == 50.0
    none = trends.weekly_max_change(trends.weekly_means(r, "us", "calendar"), "time").first()
    assert none["from_year"] is None and none["rise"] == 0.0


def test_decade_tie_gap_and_short_series(spark):
    rows = [("A", 10, ms(y, 7, 1)) for y in range(2000, 2010)] + [("A", 30, ms(y, 7, 1)) for y in (2010, 2011)]
    rows += [("B", y - 2000, ms(y, 7, 1)) for y in range(2000, 2012) if y != 2005]
    rows += [("C", 99, ms(2010, 7, 1))]
    got = {r["gisjoin"]: (r["from_year"], r["to_year"], r["rise"])
           for r in trends.decade_max_rise(trends.yearly_means(readings(spark, rows))).collect()}
    assert got == {"A": (2000, 2010, 20.0), "B": (2000, 2011, 11.0), "C": (None, None, 0.0)}


def test_calendar_decade_pairs_exact_years(spark):
    rows = [("B", y - 2000, ms(y, 7, 1)) for y in range(2000, 2012) if y != 2005]
    got = trends.calendar_decade_max_rise(trends.yearly_means(readings(spark, rows))).first()
    assert (got["from_year"], got["to_year"], got["rise"]) == (2000, 2010, 10.0)


def test_adding_a_county_never_changes_another(spark):
    base = [("A", v, ms(2020, 1, 1 + 7 * i)) for i, v in enumerate([5, 9, 3, 20, 1])]
    other = [("Z", v, ms(2020, 1, 1 + 7 * i)) for i, v in enumerate([50, 1, 80])]
    one = trends.weekly_max_change(trends.weekly_means(readings(spark, base))).collect()
    two = trends.weekly_max_change(trends.weekly_means(readings(spark, base + other))).where("gisjoin = 'A'").collect()
    assert one == two


def test_rolling_window_skips_missing_days(spark):
    r = readings(spark, [("A", 10, ms(2020, 1, 1)), ("A", 20, ms(2020, 1, 1)), ("A", 40, ms(2020, 1, 7)),
                         ("A", 70, ms(2020, 1, 8))])
    got = {str(x["date"]): (x["avg_aqi_7d"], x["readings_7d"]) for x in trends.rolling_mean(r).collect()}
    assert got == {"2020-01-01": (15.0, 2), "2020-01-07": (70 / 3, 3), "2020-01-08": (55.0, 2)}


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rows = [("A", v, ms(2020, 1, 1 + 3 * i)) for i, v in enumerate([5, 9, 3, 20, 1, 7, 7, 30])]
    r = readings(spark, rows).repartition(parts)
    got = trends.weekly_max_change(trends.weekly_means(r)).collect()
    ref = trends.weekly_max_change(trends.weekly_means(readings(spark, rows))).collect()
    assert got == ref


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from airshed.plans import profiles as P, trends as T
    d = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(map(tuple, T.weekly_max_rise(spark, d).collect()))
        b = sorted(map(tuple, P.county_daily_means(spark, d).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert sorted(map(tuple, T.weekly_max_rise(spark, d).collect())) == a
        assert sorted(map(tuple, P.county_daily_means(spark, d).collect())) == b
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
