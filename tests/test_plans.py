"""Plan shape: broadcast joins, no row-at-a-time Python, partial aggregation."""

from airshed.operators.quality import duplicate_readings
from airshed.plans import profiles, ranking, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_named_extremes_broadcasts_small_side(spark, data_root):
    p = plan(ranking.named_extremes(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_core_queries_stay_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (profiles.weekday_profile(spark, d), trends.weekly_max_rise(spark, d),
               ranking.county_extremes(spark, d), profiles.state_year_means(spark, d)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_profiles_aggregate_map_side(spark, data_root):
    p = profiles.weekday_profile(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "partial_avg" in p


def test_rise_windows_share_the_county_partitioning(spark, data_root):
    p = trends.weekly_max_rise(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in p
    assert "SinglePartition" not in p


def test_dimension_broadcast_only_within_the_checked_size(spark):
    from airshed.operators.joins import join_dimension
    facts = spark.createDataFrame([("G1", 5), ("G2", 7)], "gisjoin string, aqi int")
    dim = spark.createDataFrame([("G1", "S"), ("G2", "T"), ("G3", "U")], "gisjoin string, state string")
    small = join_dimension(facts, dim, max_rows=10)._jdf.queryExecution().analyzed().toString()
    big = join_dimension(facts, dim, max_rows=2)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in small.lower()
    assert "broadcast" not in big.lower()
    assert sorted(map(tuple, join_dimension(facts, dim, max_rows=2).collect())) == [("G1", 5, "S"), ("G2", 7, "T")]


def test_calendar_decades_compute_the_yearly_means_once(spark):
    from airshed.operators.trends import calendar_decade_max_rise, yearly_means
    from tests.helpers import ms, readings
    r = readings(spark, [("A", 10, ms(2001, 1, 1)), ("A", 25, ms(2011, 1, 1)), ("A", 99, ms(2012, 1, 1)), ("B", 5, ms(2011, 1, 1))])
    rises = calendar_decade_max_rise(yearly_means(r))
    assert "Join" not in rises._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, rises.collect())) == [("A", 2001, 2011, 15.0), ("B", None, None, 0.0)]


def test_repair_mends_each_text_once(spark):
    from airshed.operators.repair import repair
    from tests.helpers import raw
    # made-up rows: one in order, one to mend, one that stays invalid
    rows = repair(raw(spark, [("A", "42", "1577836800000", "f"), (" A", "42.0", "1577836800", "f"), ("A", "42.5", "1577836800000", "f")]))
    valid = rows.where("reason is null")
    filters = [line for line in valid._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)
    assert [tuple(r) for r in valid.select("gisjoin", "aqi", "epoch_ms", "repaired").collect()] == [
        ("A", 42, 1577836800000, False), ("A", 42, 1577836800000, True)]


def test_repeated_readings_are_counted_without_sorting_all_readings(spark):
    rows = [("G1", 0, 5, "a"), ("G1", 0, 5, "a"), ("G1", 0, 5, "b"), ("G1", 0, 6, "a"), ("G2", 1, 5, "b"), ("G2", 1, 5, "b")]
    found = duplicate_readings(spark.createDataFrame(rows, "gisjoin string, epoch_ms long, aqi int, source_file string"))
    assert sorted(tuple(r) for r in found.collect()) == [("G1", 0, 5, 3, 2), ("G2", 1, 5, 2, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    executed = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert executed.count("Exchange") == 1
