"""The effect of a measure, on made-up yearly means."""

import numpy as np
import pytest

from airshed.operators import comparison
from airshed.plans.health import measure_effect


def test_weights_leave_the_least_cost():
    draw = np.random.default_rng(4)
    for n, years, spread in ((1, 3, 100), (2, 1, 100), (40, 10, 100), (400, 10, 100), (30, 5, 0.1), (300, 10, 1)):
        target, others = draw.normal(50, 9, years), draw.normal(50, 9, (years, n))
        w = comparison.mix_weights(target, others, spread)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        # moving weight from any used county to any other can't lower the cost
        slope = 2 * others.T @ (others @ w - target) + 2 * spread * w
        assert slope[w > 0].max() <= slope.min() + 1e-6


def yearly(spark, values):
    return spark.createDataFrame([(g, y, float(v)) for g, series in values.items() for y, v in series.items()], "gisjoin string, year int, avg_aqi double")


def test_a_planted_effect_is_found(spark):
    draw = np.random.default_rng(1)
    years = range(2010, 2023)
    values = {f"C{i}": dict(zip(years, 50 + draw.normal(0, 12, 13))) for i in range(30)}
    values["T"] = {y: (values["C3"][y] + values["C8"][y]) / 2 - (9 if y >= 2020 else 0) for y in years if y != 2015}
    del values["C5"][2021], values["C6"][2015]
    table = yearly(spark, values)
    weights = comparison.comparison_weights(table, "T", 2020, 0.01)
    found = {r.gisjoin: r.weight for r in weights.collect()}
    assert set(found) == set(values) - {"T", "C5"}
    assert found["C3"] == pytest.approx(0.5, abs=0.01) and found["C8"] == pytest.approx(0.5, abs=0.01)
    effect = {r.year: r.effect for r in comparison.measure_effect(table, "T", weights).collect()}
    assert effect == {y: pytest.approx(-9 if y >= 2020 else 0, abs=0.5) for y in years if y != 2015}
    changed = {g: {y: v + 100 * (y >= 2020) for y, v in s.items()} for g, s in values.items()}
    assert {r.gisjoin: r.weight for r in comparison.comparison_weights(yearly(spark, changed), "T", 2020, 0.01).collect()} == pytest.approx(found)


@pytest.mark.parametrize("values", [{"T": {2019: 5, 2020: 6}}, {"T": {2020: 6}, "A": {2019: 1, 2020: 2}}, {"T": {2019: 5, 2020: 6}, "A": {2020: 2}}])
def test_nothing_is_expected_without_comparison(spark, values):
    table = yearly(spark, values)
    rows = comparison.measure_effect(table, "T", comparison.comparison_weights(table, "T", 2020)).collect()
    assert len(rows) == len(values["T"]) and all(r.expected_aqi is None and r.effect is None for r in rows)


def test_the_county_with_most_readings_is_studied(spark, data_root):
    rows = measure_effect(spark, f"{data_root}/sf0.001").collect()
    assert len({r.gisjoin for r in rows}) == 1 and {r.year for r in rows} <= set(range(2010, 2023))
    assert all(r.effect == pytest.approx(r.avg_aqi - r.expected_aqi) for r in rows)
