"""Counties in space: the nearest one that reports, and neighbours with a common border.

Both compare only counties that lie close together, found by equal grid cells, so no step looks at all
pairs. The county table has a fixed size, whatever the number of readings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.geometry import centre, distance_km, on_sphere, polygons, share_a_point, to_units

#: Width of the first grid, as a share of the globe's radius: about 100 km.
FIRST_CELL = 1 / 64
#: Degrees of a cell when borders are compared.
BORDER_CELL = 1.0


def nearest_reporting(features: DataFrame, reporting: DataFrame) -> DataFrame:
    """For each county that isn't in ``reporting`` (gisjoin, avg_aqi), the nearest one that is.

    Centres lie in a grid of cubes around the globe. A county meets those in its own and the 26 cubes
    around it; if the best is no further away than a cube is wide, none outside can be nearer. The
    others go on with cubes twice as wide, until one cube holds the globe. Ties go to the smaller code.
    A county without a readable outline is never the nearest and has none.
    """
    places = (features.select(F.col("GISJOIN").alias("gisjoin"), centre(polygons(F.col("geometry"))).alias("at"))
              .dropDuplicates(["gisjoin"]).join(reporting.withColumn("reports", F.lit(True)), "gisjoin", "left").checkpoint())
    targets = places.where("reports and at is not null").select(
        F.col("gisjoin").alias("nearest_gisjoin"), F.col("avg_aqi").alias("nearest_aqi"), F.col("at").alias("there"))
    silent = places.where("reports is null").select("gisjoin", "at")
    pending, width, found = silent.where("at is not null"), FIRST_CELL, []
    while width < 4 and not pending.isEmpty():
        cell = lambda place: [F.floor(x / width) for x in on_sphere(F.col(place))]
        around = F.array(*[F.array(*[c + d for c, d in zip(cell("at"), step)]) for step in _STEPS])
        near = (pending.withColumn("cell", F.explode(around)).join(targets.withColumn("cell", F.array(*cell("there"))), "cell")
                .withColumn("distance_km", distance_km(F.col("at"), F.col("there"))).groupBy("gisjoin")
                .agg(F.min(F.struct("distance_km", "nearest_gisjoin", "nearest_aqi")).alias("best")))
        # a chord as long as a cube is wide; the last cubes hold the globe
        sure = 2 * 6371.0 * F.asin(F.lit(min(width / 2, 1.0))) * (1 - 1e-9) if width < 2 else F.lit(float("inf"))
        done = near.where(F.col("best.distance_km") <= sure).checkpoint()
        found.append(done)
        pending = pending.join(done, "gisjoin", "left_anti").checkpoint()
        width *= 2
    best = reduce(DataFrame.unionByName, found) if found else silent.limit(0).select(
        "gisjoin", F.lit(None).cast("struct<distance_km:double,nearest_gisjoin:string,nearest_aqi:double>").alias("best"))
    return silent.join(best, "gisjoin", "left").select("gisjoin", "best.nearest_gisjoin", "best.distance_km", "best.nearest_aqi")


_STEPS = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


def neighbours(features: DataFrame) -> DataFrame:
    """(gisjoin, neighbour), in both directions, of counties whose areas share a point."""
    outlines = (features.select(F.col("GISJOIN").alias("gisjoin"), polygons(F.col("geometry")).alias("outline"))
                .where("outline is not null").dropDuplicates(["gisjoin"]))
    points = F.flatten(F.flatten("outline"))
    edge = lambda pick, i: pick(F.transform(points, lambda p: p[i]))
    boxes = outlines.select("gisjoin", *[edge(f, i).alias(n) for n, f, i in (
        ("west", F.array_min, 0), ("east", F.array_max, 0), ("south", F.array_min, 1), ("north", F.array_max, 1))])
    span = lambda low, high: F.sequence(F.floor(F.col(low) / BORDER_CELL), F.floor(F.col(high) / BORDER_CELL))
    cells = boxes.withColumn("x", F.explode(span("west", "east"))).withColumn("y", F.explode(span("south", "north")))
    a, b = cells.alias("a"), cells.alias("b")
    meet = F.expr("a.gisjoin < b.gisjoin and a.west <= b.east and b.west <= a.east and a.south <= b.north and b.south <= a.north")
    pairs = (a.join(b, (F.col("a.x") == F.col("b.x")) & (F.col("a.y") == F.col("b.y")) & meet)
             .select(F.col("a.gisjoin").alias("gisjoin"), F.col("b.gisjoin").alias("neighbour")).distinct())
    other = outlines.select(F.col("gisjoin").alias("neighbour"), F.col("outline").alias("other"))

    def touching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            meets = [share_a_point(to_units(x), to_units(y)) for x, y in zip(batch["outline"], batch["other"])]
            yield batch.loc[meets, ["gisjoin", "neighbour"]]

    found = pairs.join(outlines, "gisjoin").join(other, "neighbour").mapInPandas(touching, "gisjoin string, neighbour string")
    both = F.explode(F.array(F.struct("gisjoin", "neighbour"), F.struct(F.col("neighbour").alias("gisjoin"), F.col("gisjoin").alias("neighbour"))))
    return found.select(both.alias("p")).select("p.gisjoin", "p.neighbour")
