"""Nearest reporting counties and spreading events, against plain searches over all pairs. Outlines are made up."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.functions.geometry import share_a_point, to_units
from airshed.operators import components, events, geography


def square(x, y, size=1.0, hole=None):
    ring = lambda x, y, s: [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]
    return [ring(x, y, size), *([ring(*hole)] if hole else [])]


def geojson(*polygons):
    return json.dumps({"type": "Polygon", "coordinates": polygons[0]} if len(polygons) == 1 else {"type": "MultiPolygon", "coordinates": polygons})


@pytest.mark.parametrize("a, b, meet", [
    (square(0, 0), square(1, 0), True),  # a common edge
    (square(0, 0), square(1, 1), True),  # a common corner
    (square(0, 0), square(1.0000001, 0), False),
    (square(0, 0, 9), square(3, 3), True),  # one within the other
    (square(0, 0, 9, hole=(2, 2, 5)), square(3, 3), False),  # one in the other's hole
    (square(0, 0, 9, hole=(2, 2, 5)), square(2, 3), True),  # in the hole, at its edge
    (square(0, 0, 2), [[[1, 2], [3, 2], [3, 5], [1, 2]]], True),  # along part of an edge
    (square(0, 0), square(0, 0), True),
])
def test_areas_that_share_a_point(a, b, meet):
    x, y = to_units([a]), to_units([b])
    assert share_a_point(x, y) is meet and share_a_point(y, x) is meet


def features(spark, outlines):
    return spark.createDataFrame(list(outlines.items()), "GISJOIN string, geometry string")


def test_nearest_reporting_county_equals_a_search_over_all(spark):
    draw = random.Random(2)
    places = {f"G{i:03d}": (draw.uniform(-179, 178), math.degrees(math.asin(draw.uniform(-0.99, 0.98)))) for i in range(150)}
    places |= {f"T{i}": (10.0, 20.0) for i in range(4)}  # ties
    outlines = {g: geojson(square(x, y, 0.5)) for g, (x, y) in places.items()}
    outlines |= {"N1": None, "N2": None, "B1": "{broken", "B2": '{"type":"Polygon","coordinates":[]}', "B3": '{"type":"Point","coordinates":[1,2]}'}
    reports = [g for i, g in enumerate(sorted(outlines)) if i % 3 == 0] + ["T1", "T2", "N2", "unknown"]
    found = geography.nearest_reporting(features(spark, outlines).union(features(spark, outlines)),
                                        spark.createDataFrame([(g, float(i)) for i, g in enumerate(sorted(set(reports)))], "gisjoin string, avg_aqi double"))
    rows = {r.gisjoin: r for r in found.collect()}
    assert len(rows) == found.count() and set(rows) == set(outlines) - set(reports)

    def far(a, b):
        (x, y), (u, v) = ([math.radians(c + 0.25) for c in places[g]] for g in (a, b))
        return 6371 * math.acos(min(1, math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)))

    for g, row in rows.items():
        if g not in places:
            assert row[1:] == (None, None, None)
            continue
        best = min((round(far(g, r), 3), r) for r in reports if r in places)
        assert row.nearest_gisjoin == best[1] and row.distance_km == pytest.approx(best[0], abs=0.01), g


def test_nearest_without_any_reporting_county(spark):
    none = spark.createDataFrame([], "gisjoin string, avg_aqi double")
    rows = geography.nearest_reporting(features(spark, {"A": geojson(square(0, 0)), "B": None}), none).collect()
    assert sorted(tuple(r) for r in rows) == [("A", None, None, None), ("B", None, None, None)]


def groups(nodes, linked):
    """Groups of nodes by plain search."""
    left, found = set(nodes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if linked(x, y)}
            left -= near
            todo += near
        found.append(group)
    return found


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(0, 1), (5, 5)]
    rows = components.components(spark.createDataFrame(links, "a int, b int")).collect()
    nodes = {x for a, b in links for x in (a, b) if a != b}
    both = set(links) | {(b, a) for a, b in links}
    expected = {n: min(g) for g in groups(nodes, lambda x, y: (x, y) in both) for n in g}
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)


def test_spreading_episodes_equal_a_search_over_days(spark):
    draw = random.Random(9)
    counties = {f"G{x}{y}": geojson(square(x, y)) for x in range(5) for y in range(4)} | {"G90": None}
    daily = [(g, dt.date(2020, 1, 25) + dt.timedelta(i), float(draw.choice([40, 60, 100, 130, 130, 170]) if draw.random() < 0.5 else 20))
             for g in [*counties, "no feature"] for i in range(40)]
    neighbours = geography.neighbours(features(spark, counties))
    at = {(r.gisjoin, r.neighbour) for r in neighbours.collect()}
    assert at == {(a, b) for a in counties for b in counties if a != b and "G90" not in (a, b)
                  and abs(int(a[1]) - int(b[1])) <= 1 and abs(int(a[2]) - int(b[2])) <= 1}
    bad = {(g, d): v for g, d, v in daily if v > 100}
    expected = []
    for group in groups(bad, lambda x, y: abs((x[1] - y[1]).days) <= 1 and (x[0] == y[0] or (x[0], y[0]) in at)):
        start, peak = min(d for _, d in group), min(group, key=lambda k: (-bad[k], k[1], k[0]))
        expected.append((start, min(g for g, d in group if d == start), max(d for _, d in group), len({g for g, _ in group}), len(group), bad[peak], peak[1], peak[0]))
    found = events.spreading_episodes(spark.createDataFrame(daily, "gisjoin string, date date, avg_aqi double"), neighbours)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert max(e[3] for e in expected) > 3
    assert found.where(F.col("counties") < 1).count() == 0
