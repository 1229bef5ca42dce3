"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

from airshed import schemas

MS_DAY = 86_400_000


def ms(y: int, m: int, d: int, extra_ms: int = 0) -> int:
    return (dt.date(y, m, d) - dt.date(1970, 1, 1)).days * MS_DAY + extra_ms


def readings(spark, rows):
    """rows: (gisjoin, aqi, epoch_ms)."""
    return spark.createDataFrame(rows, schemas.READINGS)


def raw(spark, rows):
    """rows: (GISJOIN, aqi text, epoch text or None for a null struct, source_file)."""
    data = [(g, a, None if e is None else (e,), f) for g, a, e, f in rows]
    return spark.createDataFrame(
        data, "GISJOIN string, aqi string, epoch_time struct<`$numberLong`: string>, source_file string")
