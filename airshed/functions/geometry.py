"""County outlines: GeoJSON text read in Spark expressions, distances on the globe, and shared borders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
_POLYGON = "array<array<array<double>>>"
#: Outlines are compared in whole units of a ten-millionth degree, about a centimetre.
UNITS = 10_000_000


def polygons(geometry: Column) -> Column:
    """Polygons of a GeoJSON Polygon or MultiPolygon, as array (polygon) of array (ring) of positions.

    Null for null text, text that isn't such JSON, and outlines without positions or with a position
    that lacks a number.
    """
    read = lambda kind: F.from_json(geometry, f"type string, coordinates {kind}")
    many = F.when(F.get_json_object(geometry, "$.type") == "Polygon", F.array(read(_POLYGON).coordinates)).when(
        F.get_json_object(geometry, "$.type") == "MultiPolygon", read(f"array<{_POLYGON}>").coordinates)
    points = F.flatten(F.flatten(many))
    whole = (F.size(points) > 0) & F.forall(points, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    return F.when(whole, many)


def centre(outline: Column) -> Column:
    """(lon, lat) halfway between the outermost positions of ``polygons``; null for a null outline."""
    points = F.flatten(F.flatten(outline))
    middle = lambda i: (F.array_min(F.transform(points, lambda p: p[i])) + F.array_max(F.transform(points, lambda p: p[i]))) / 2
    return F.when(outline.isNotNull(), F.struct(middle(0).alias("lon"), middle(1).alias("lat")))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two (lon, lat) on a sphere."""
    half = lambda x, y: F.pow(F.sin(F.radians(x - y) / 2), 2)
    square = half(a.lat, b.lat) + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * half(a.lon, b.lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def on_sphere(place: Column) -> list[Column]:
    """x, y and z of a (lon, lat) on a sphere of radius 1."""
    lon, lat = F.radians(place.lon), F.radians(place.lat)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


Rings = list[np.ndarray]


def to_units(outline) -> list[Rings]:
    """Closed rings of each polygon, as whole numbers of ``UNITS``."""
    found = []
    for polygon in outline:
        rings = [np.rint(np.array([(p[0], p[1]) for p in ring]) * UNITS).astype(np.int64) for ring in polygon if len(ring)]
        found.append([np.concatenate([r, r[:1]]) for r in rings])
    return [rings for rings in found if rings]


def share_a_point(a: list[Rings], b: list[Rings]) -> bool:
    """Whether two areas meet: their borders touch or cross, or one holds a part of the other."""
    if any(_borders_meet(p, q) for x in a for p in x for y in b for q in y):
        return True
    return any(_inside(y[0][0], x) for y in b for x in a) or any(_inside(x[0][0], y) for x in a for y in b)


def _side(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """On which side of the line through p and q the point r lies: -1, 0 or 1."""
    return np.sign((q[..., 0] - p[..., 0]) * (r[..., 1] - p[..., 1]) - (q[..., 1] - p[..., 1]) * (r[..., 0] - p[..., 0]))


def _borders_meet(p: np.ndarray, q: np.ndarray) -> bool:
    """Whether any edge of ring ``p`` has a point in common with any edge of ring ``q``."""
    boxes = lambda ring: (np.minimum(ring[:-1], ring[1:]), np.maximum(ring[:-1], ring[1:]))
    (low, high), (other_low, other_high) = boxes(p), boxes(q)
    near = (low <= q.max(0)).all(1) & (high >= q.min(0)).all(1)
    for i in np.flatnonzero(near):
        j = np.flatnonzero((low[i] <= other_high).all(1) & (high[i] >= other_low).all(1))
        a, b, c, d = p[i], p[i + 1], q[j], q[j + 1]
        if ((_side(a, b, c) * _side(a, b, d) <= 0) & (_side(c, d, a) * _side(c, d, b) <= 0)).any():
            return True
    return False


def _inside(point: np.ndarray, rings: Rings) -> bool:
    """Whether a point that lies on no border is within the outer ring and in no hole."""
    crossed = 0
    for ring in rings:
        a, b = ring[:-1], ring[1:]
        up = (a[:, 1] > point[1]) != (b[:, 1] > point[1])
        crossed += int((up & (_side(a, b, point) == np.where(b[:, 1] > a[:, 1], 1, -1))).sum())
    return crossed % 2 == 1
