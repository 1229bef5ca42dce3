"""Stored tables and streams after crashes, replays and new checkpoints, and odd text and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import calendar
from airshed.functions.text import csv_fields, parse_int
from airshed.sources import files
from airshed.sources.keyed import KeyedTable
from airshed.streaming import jobs
from airshed.streaming.sources import export_stream
from tests.helpers import ms


def land(spark, folder, name, rows):
    data = [("G1", str(aqi), (str(t),), name, dt.datetime(2020, 1, 1)) for aqi, t in rows]
    spark.createDataFrame(data, schemas.RAW_READING_WITH_FILE).coalesce(1).write.mode("append").parquet(folder)


def test_a_failed_merge_leaves_the_table_readable(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"])
    rows = lambda v: spark.createDataFrame([("a", v)], "k string, v int")
    table.upsert(rows(1), "s", 0)
    with pytest.raises(Exception):
        table.upsert(rows(2).withColumn("v", F.raise_error(F.lit("stop")).cast("int")), "s", 1)
    assert [r.v for r in table.read().collect()] == [1]
    table.upsert(rows(2), "s", 1)
    table.upsert(rows(9), "s", 1)  # a replay
    assert [r.v for r in table.read().collect()] == [2]
    table.upsert(rows(3), "another stream", 0)
    assert [r.v for r in table.read().collect()] == [3]


def test_a_new_checkpoint_adds_to_the_table(spark, tmp_path):
    out = f"{tmp_path}/readings"
    spark.createDataFrame([("G0", 5, 0)], schemas.READINGS).write.parquet(out)
    for turn in range(2):
        land(spark, f"{tmp_path}/in{turn}", f"f{turn}", [(turn, ms(2020, 1, 1))])
        for _ in range(2):  # the second run finds nothing new
            jobs.clean_readings_stream(export_stream(spark, f"{tmp_path}/in{turn}"), out, f"{tmp_path}/q", f"{tmp_path}/ck{turn}")
    assert sorted(r.aqi for r in jobs.read_clean_readings(spark, out).collect()) == [0, 1, 5]


def test_integers_and_quoted_fields(spark):
    texts = {"42": 42, "42\n": None, "42\r": None, "+7": 7, "": None, " 4": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_int(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts
    long = "x," * 50_000
    row = spark.createDataFrame([(f'"{long}",1,"a""b"',)], "t string").select(csv_fields(F.col("t")).alias("f")).first()
    assert row.f == [long, "1", 'a"b']


def test_times_beyond_the_calendar_keep_their_weekday(spark):
    cycle = 146_097 * calendar.MS_PER_DAY
    real = ms(2020, 3, 5, 123)
    times = [real, real + 50_000 * cycle, real - 60 * cycle, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select(calendar.utc_date("t").alias("d")).select(
        calendar.weekday_name("d").alias("w"), calendar.month_name("d").alias("m"), F.year("d").alias("y")).collect()
    assert [tuple(r) for r in rows[:3]] == [("THURSDAY", "MARCH", 2020), ("THURSDAY", "MARCH", 9620), ("THURSDAY", "MARCH", 9620)]
    assert all(9600 <= r.y <= 9999 for r in rows[3:])


def test_county_names_with_line_breaks_come_back(spark, tmp_path):
    rows = [("G1", "A", "two\nlines", 'quote " and, comma'), ("G2", "B", None, "")]
    files.write_locations_csv(spark.createDataFrame(rows, schemas.LOCATIONS), f"{tmp_path}/l")
    assert sorted(tuple(r) for r in files.read_locations_csv(spark, f"{tmp_path}/l").collect()) == rows


@pytest.mark.parametrize("job", ["clean", "daily"])
def test_a_batch_of_readings_is_not_held_in_memory(spark, tmp_path, monkeypatch, job):
    land(spark, f"{tmp_path}/in", "f", [(n, ms(2020, 1, 1)) for n in range(50)])
    frame, held = type(spark.range(1)), [0]
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df.count()) or persist(df, *level))
    stream = export_stream(spark, f"{tmp_path}/in")
    if job == "clean":
        jobs.clean_readings_stream(stream, f"{tmp_path}/r", f"{tmp_path}/q", f"{tmp_path}/ck")
        assert jobs.read_clean_readings(spark, f"{tmp_path}/r").count() == 50
    else:
        jobs.daily_means_watermark_stream(stream, f"{tmp_path}/d", f"{tmp_path}/ck")
        assert [r.readings for r in jobs.read_daily_means(spark, f"{tmp_path}/d").collect()] == [50]
    assert max(held) <= 1  # one row for the export file
