"""First alerts of a stream that stops within a batch and starts again. Readings are made up."""

import datetime as dt
import random

import pytest

from airshed import schemas
from airshed.streaming import jobs
from airshed.streaming.sources import export_stream
from tests.helpers import ms


def land(spark, folder, rows):
    data = [(g, str(aqi), (str(t),), file, time) for g, aqi, t, file, time in rows]
    spark.createDataFrame(data, schemas.RAW_READING_WITH_FILE).coalesce(1).write.mode("append").parquet(folder)


def plain_alerts(rows):
    """The first file with a high reading for each county and date, files taken one by one."""
    sent = {}
    for time, file in sorted({r[4:2:-1] for r in rows}):
        for g, aqi, t, *_ in sorted((r for r in rows if r[4:2:-1] == (time, file)), key=lambda r: -r[1]):
            if aqi > 150:
                sent.setdefault((g, dt.date(1970, 1, 1) + dt.timedelta(t // 86_400_000)), (aqi, file, time))
    return sorted((*k, *v) for k, v in sent.items())


def test_each_alert_is_sent_once_over_stops_within_a_batch(spark, tmp_path, monkeypatch):
    draw, folder, rows = random.Random(5), f"{tmp_path}/in", []
    write = jobs._write_batch

    def stop_after_writing(*args):
        write(*args)
        raise OSError("stopped within the batch")

    for turn in range(4):
        files = [(f"f{turn}{i}", dt.datetime(2020, 1, 1 + turn, i // 2)) for i in range(5)]
        new = [(f"G{draw.randrange(4)}", draw.choice([90, 150, 151, 180, 300]), ms(2020, 1, draw.randrange(1, 9), draw.randrange(10**7)), *draw.choice(files))
               for _ in range(60)]
        rows += new
        land(spark, folder, new + new[:9])  # repeated rows change nothing
        run = lambda: jobs.first_alerts_stream(export_stream(spark, folder, 1), f"{tmp_path}/alerts", f"{tmp_path}/ck")
        if turn % 2:
            monkeypatch.setattr(jobs, "_write_batch", stop_after_writing)
            with pytest.raises(Exception, match="stopped within the batch"):
                run()
            monkeypatch.setattr(jobs, "_write_batch", write)
        run()
        alerts = sorted(tuple(r) for r in jobs.read_first_alerts(spark, f"{tmp_path}/alerts").collect())
        assert alerts == plain_alerts(rows)


def test_alerts_are_not_worked_out_one_by_one(spark, tmp_path):
    """A Python call for each county and date would take milliseconds, and there are as many as there are alerts."""
    day = dt.datetime(2020, 1, 1)
    land(spark, f"{tmp_path}/in", [(f"G{n}", 151 + k, ms(2020, 1, 1), f"f{k}", day) for n in range(300) for k in range(2)])
    query = jobs.first_alerts_stream(export_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/alerts", f"{tmp_path}/ck")
    assert {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]} == {"dedupe"}
    alerts = jobs.read_first_alerts(spark, f"{tmp_path}/alerts").collect()
    assert len(alerts) == 300 and {(a.aqi, a.source_file) for a in alerts} == {(151, "f0")}
