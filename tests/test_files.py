"""File round trips through real JSON, CSV and text files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from airshed.functions.formatting import shortest_decimal_py
from airshed.operators import cleaning
from airshed.plans import ingest, reports
from airshed.sources import files
from tests.helpers import readings


def test_raw_json_exports(spark, tmp_path):
    d = tmp_path / "exports"
    d.mkdir()
    # Made-up exports: numbers quoted and unquoted, extra keys, an empty array.
    (d / "a.json").write_text(json.dumps([
        {"GISJOIN": "G0100010", "aqi": 7, "epoch_time": {"$numberLong": "1577836800000"}, "geometry": {"x": 1}},
        {"GISJOIN": "G0100010", "aqi": "7", "epoch_time": {"$numberLong": "1577836800000"}, "extra": True},
        {"GISJOIN": "G0100020", "epoch_time": {"$numberLong": "1577836800000"}},
    ]))
    (d / "b.json").write_text("[]")
    raw = files.read_raw_readings(spark, str(d))
    c = cleaning.classify(raw).orderBy("gisjoin", "aqi_text").collect()
    assert [(r["gisjoin"], r["aqi"], r["reason"]) for r in c] == [
        ("G0100010", 7, None), ("G0100010", 7, None), ("G0100020", None, "bad_aqi")]
    assert {r["source_file"] for r in c} == {"a.json"}


def test_raw_feature_state_from_encoded_name(spark, tmp_path):
    d = tmp_path / "features"
    d.mkdir()
    (d / "linkedGeometry_New York.json").write_text(json.dumps([
        {"GISJOIN": "G3600010", "properties": {"NAME10": "Alder", "NAMELSAD10": "Alder County"},
         "geometry": {"type": "Polygon", "coordinates": []}}]))
    (d / "linkedGeometry_A+B.json").write_text(json.dumps([
        {"GISJOIN": "G3600020", "properties": {"NAME10": "Bay", "NAMELSAD10": "Bay County"}}]))
    loc = cleaning.flatten_features(files.read_raw_features(spark, str(d)))
    assert sorted((r["gisjoin"], r["state"]) for r in loc.collect()) == [("G3600010", "New York"),
                                                                         ("G3600020", "A+B")]


def test_location_exports_job(spark, tmp_path):
    d = tmp_path / "features"
    d.mkdir()
    # Made-up feature exports for two states, one of them with a space in its name.
    for state, code, name in (("New York", "G3600010", "Alder"), ("Oro", "G7700010", "Bay, North")):
        (d / f"linkedGeometry_{state}.json").write_text(json.dumps([
            {"GISJOIN": code, "properties": {"NAME10": name, "NAMELSAD10": name + " County"}, "geometry": None}]))
    got = ingest.clean_location_exports_job(spark, str(d), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("G3600010", "New York", "Alder", "Alder County"),
                                       ("G7700010", "Oro", "Bay, North", "Bay, North County")]


def test_locations_csv_keeps_every_character(spark, tmp_path):
    rows = [("G1", "New York", "St. Mary's ", "St. Mary's County"), ("G2", "Oro", "Véldreford, Ñu", None),
            ("G3", "Baja-Norte", '"Quoted"', ""), ("G4", "X", None, "Ümlaut Parish"), ("G4", "X", None, "Ümlaut Parish")]
    df = spark.createDataFrame(rows, "gisjoin string, state string, county string, county_full string")
    files.write_locations_csv(df, str(tmp_path / "loc"))
    back = files.read_locations_csv(spark, str(tmp_path / "loc")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_readings_csv_round_trip_with_odd_keys(spark, tmp_path):
    rows = [("G1 ", 5, 1), ("G,2", -1, 1577836800), ("G3", 0, -5), ("two\nlines", 1, 2), ('say "x"', 1, 2), ("", 3, 4)]
    files.write_readings_csv(readings(spark, rows), str(tmp_path / "r"))
    back = files.read_readings_csv(spark, str(tmp_path / "r")).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


@pytest.mark.parametrize("line", ["A,1.5,2", ",1,2", "A,,2", "A,1,"])
def test_csv_reader_rejects_bad_rows(spark, tmp_path, line):
    p = tmp_path / "bad.csv"
    p.write_text(f"B,1,2\n{line}\n")
    with pytest.raises(Exception):
        files.read_readings_csv(spark, str(p)).collect()


def test_csv_locations_need_a_code(spark, tmp_path):
    p = tmp_path / "bad.csv"
    p.write_text("A,S,,\n,S,Elm,Elm County\n")
    with pytest.raises(Exception, match="a CSV row has no gisjoin"):
        files.read_locations_csv(spark, str(p)).collect()


def test_stage_layouts(spark, tmp_path):
    yearly = spark.createDataFrame([("G9200050", 2020, 41.25), ("G1", 2001, 1 / 3)], "gisjoin string, year int, avg_aqi double")
    lines = [r[0] for r in files.yearly_stage_lines(yearly).collect()]
    assert lines == ["G9200050,2020,\t41.25", "G1,2001,\t0.3333333333333333"]
    files.write_stage(files.yearly_stage_lines(yearly), str(tmp_path / "y"))
    assert sorted(map(tuple, files.read_yearly_stage(spark, str(tmp_path / "y")).collect())) == sorted(map(tuple, yearly.collect()))
    weekly = spark.createDataFrame([("G9200050", 2020, 1, 41.25)], "gisjoin string, year int, week int, avg_aqi double")
    assert files.weekly_stage_lines(weekly).first()[0] == "G9200050,1,2020,\t41.25"
    files.write_stage(files.weekly_stage_lines(weekly), str(tmp_path / "w"))
    assert tuple(files.read_weekly_stage(spark, str(tmp_path / "w")).first()) == ("G9200050", 2020, 1, 41.25)


def test_report_line_formats(spark):
    prof = spark.createDataFrame([("MONDAY", 3.0), ("FRIDAY", 41.25)], "weekday string, avg_aqi double")
    got = [(r["line_no"], r["line"]) for r in reports.profile_lines(prof, "weekday", "weekday").collect()]
    assert sorted(got) == [(1, "FRIDAY\t41.25"), (2, "MONDAY\t3.0")]
    named = spark.createDataFrame([("lowest", "G2", 31, "North Tamelon", "Calbarcrest"),
                                   ("highest", "G2", 31, "North Tamelon", None)],
                                  "side string, gisjoin string, avg_aqi bigint, state string, county string")
    ext = sorted((r["line_no"], r["side"], r["line"]) for r in reports.extremes_lines(named).collect())
    assert ext == [(1, "highest", "31 North Tamelon  "), (2, "lowest", "31 North Tamelon Calbarcrest ")]
    rise = spark.createDataFrame([("G9200050", None, None, None, None, 0.0), ("G1", 2020, 1, 2020, 2, 40.0)],
                                 "gisjoin string, from_year int, from_week int, to_year int, to_week int, rise double")
    lines = {r["gisjoin"]: r["line"] for r in reports.rise_lines(rise, "weekly", reports.WEEKLY_PERIODS).collect()}
    assert lines == {"G9200050": "G9200050\t : 0.0", "G1": "G1\t2020,1,2020,2 : 40.0"}


def test_report_lines_over_data(spark, data_root):
    d = f"{data_root}/sf0.001"
    from airshed.plans import profiles, trends
    lines = {(r["report"], r["line_no"]): r["line"] for r in reports.profile_report_lines(spark, d).collect()}
    wd = profiles.weekday_profile(spark, d).collect()
    for i, r in enumerate(wd, 1):
        assert lines[("weekday", i)] == f"{r['weekday']}\t{shortest_decimal_py(r['avg_aqi'])}"
    rise = {r["gisjoin"]: r for r in trends.decade_max_rise(spark, d).collect()}
    for r in reports.rise_report_lines(spark, d).where("report = 'decade'").collect():
        x = rise[r["gisjoin"]]
        periods = "" if x["from_year"] is None else f"{x['from_year']},{x['to_year']}"
        assert r["line"] == f"{x['gisjoin']}\t{periods} : {shortest_decimal_py(x['rise'])}"


def test_written_reports_are_in_order(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    reports.write_profile_reports(spark, d, str(tmp_path / "p"))
    text = "".join(open(os.path.join(tmp_path / "p" / "month", f)).read()
                   for f in sorted(os.listdir(tmp_path / "p" / "month")) if f.startswith("part-"))
    labels = [line.split("\t")[0] for line in text.splitlines()]
    assert labels == sorted(labels) and labels[0] == "APRIL"


def test_strict_ingestion_fails_without_output(spark, data_root, tmp_path):
    out = tmp_path / "strict"
    with pytest.raises(ingest.InvalidReadingsError, match="aqi_general_score"):
        ingest.clean_readings_strict_job(spark, f"{data_root}/sf0.001/aqi_raw.parquet", str(out))
    assert not out.exists()


def test_strict_ingestion_on_clean_input(spark, data_root, tmp_path):
    from airshed.functions.text import parse_int
    raw = spark.read.parquet(f"{data_root}/sf0.001/aqi_raw.parquet")
    good = raw.where(F.col("GISJOIN").isNotNull() & parse_int(F.col("aqi"), "int").isNotNull()
                     & parse_int(F.col("epoch_time.$numberLong"), "bigint").isNotNull())
    good.write.parquet(str(tmp_path / "good"))
    out = ingest.clean_readings_strict_job(spark, str(tmp_path / "good"), str(tmp_path / "out"))
    assert out.count() == good.count() == cleaning.valid_readings(raw).count()


def test_upsert_is_idempotent_and_replaces(spark, tmp_path):
    feats = spark.createDataFrame([("G1", ("A", "A County"), "linkedGeometry_S.json"),
                                   ("G1", ("A", "A County"), "linkedGeometry_S.json")],
                                  "GISJOIN string, properties struct<NAME10: string, NAMELSAD10: string>, source_file string")
    path = str(tmp_path / "dim")
    ingest.upsert_locations(spark, feats, path)
    once = sorted(map(tuple, ingest.upsert_locations(spark, feats, path).collect()))
    assert once == [("G1", "S", "A", "A County")]
    newer = spark.createDataFrame([("G1", ("B", "B County"), "linkedGeometry_S.json"),
                                   ("G2", ("C", "C County"), "linkedGeometry_T.json")], feats.schema)
    got = sorted(map(tuple, ingest.upsert_locations(spark, newer, path).collect()))
    assert got == [("G1", "S", "B", "B County"), ("G2", "T", "C", "C County")]


def test_year_partitions_prune(spark, data_root, tmp_path):
    out = str(tmp_path / "by_year")
    ingest.readings_by_year_job(spark, f"{data_root}/sf0.001/aqi_raw.parquet", out)
    q = ingest.read_readings_by_year(spark, out).where(F.col("year") == 2020)
    plan = q._jdf.queryExecution().executedPlan().toString()
    part_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2020" in part_filters
    lo, hi = 1577836800000, 1609459200000
    assert q.count() == q.where((F.col("epoch_ms") >= lo) & (F.col("epoch_ms") < hi)).count()


def test_extremes_lines_over_data(spark, data_root):
    from airshed.plans import ranking
    d = f"{data_root}/sf0.01"
    named = {(r["side"], r["gisjoin"]): r for r in ranking.named_extremes(spark, d).collect()}
    lines = sorted(reports.extremes_report_lines(spark, d).collect(), key=lambda r: r["line_no"])
    assert [(r["gisjoin"], r["side"]) for r in lines] == sorted((g, s) for s, g in named)
    for r in lines:
        x = named[(r["side"], r["gisjoin"])]
        assert r["line"] == f"{x['avg_aqi']} {x['state']} {x['county'] or ''} "


def test_json_exports_job_end_to_end(spark, tmp_path):
    d = tmp_path / "exports"
    d.mkdir()
    # Made-up state exports; one repeated reading across two files and one bad AQI.
    (d / "aqi_general_score.Oro.2020-01.raw_data.json").write_text(json.dumps([
        {"GISJOIN": "G7700010", "aqi": 12, "epoch_time": {"$numberLong": "1577836800000"}},
        {"GISJOIN": "G7700010", "aqi": "N/A", "epoch_time": {"$numberLong": "1577836800000"}},
    ]))
    (d / "aqi_general_score.Oro.2020-02.raw_data.json").write_text(json.dumps([
        {"GISJOIN": "G7700010", "aqi": "12", "epoch_time": {"$numberLong": "1577836800000"}},
    ]))
    out = ingest.clean_json_exports_job(spark, str(d), str(tmp_path / "r"), str(tmp_path / "q"))
    assert sorted(map(tuple, out.collect())) == [("G7700010", 12, 1577836800000)] * 2
    q = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r["aqi_text"], r["reason"]) for r in q] == [("N/A", "bad_aqi")]


def test_broken_exports_are_reported_and_hide_nothing(spark, tmp_path):
    """One whole and one cut-off file of each kind; the cut was made for this test."""
    aqi, features = tmp_path / "aqi", tmp_path / "features"
    aqi.mkdir(), features.mkdir()
    row = '{"GISJOIN": "G1", "aqi": %s, "epoch_time": {"$numberLong": "0"}}'
    (aqi / "whole.json").write_text("[" + row % 42 + ", " + row % '"42"' + "]")
    (aqi / "cut.json").write_text(f"[{row % 1}, {row % 2}"[:-9])
    county = '{"GISJOIN": "G1", "properties": {"NAME10": "Elm", "NAMELSAD10": "Elm County"}}'
    (features / "linkedGeometry_North East.json").write_text(f"[{county}, {county}]")
    (features / "linkedGeometry_Cut.json").write_text(f"[{county}, {county[:20]}")
    out = str(tmp_path / "out")
    found = ingest.named_exports_job(spark, str(aqi), str(features), out).collect()
    assert [tuple(r) for r in found if r.aqi == 42] == [("G1", 42, 0, "North East", "Elm", "Elm County")] * 2
    rejects = spark.read.parquet(f"{out}/quarantine").where("reason = 'broken_file'")
    assert [r.source_file for r in rejects.collect()] == ["cut.json"]
    assert [r.source_file for r in spark.read.parquet(f"{out}/locations_quarantine").collect()] == ["linkedGeometry_Cut.json"]


def test_every_export_is_read_or_reported(spark, tmp_path):
    """Exports that aren't one whole array, made up for this test, beside whole ones."""
    row = '{"GISJOIN": "%s", "aqi": 1, "epoch_time": {"$numberLong": "0"}}'
    texts = {"whole": f"[{row % 'A'}]\n", "none": "[]", "marked": f"\ufeff[{row % 'B'}]", "mixed": f"[{row % 'C'}, 7, null, {{}}]",
             "empty": "", "blank": " \n", "two": f"[{row % 'D'}][{row % 'E'}]", "listed": f"[{row % 'D'}], [{row % 'E'}]",
             "tail": f"[{row % 'F'}] and more", "cut": f"[{row % 'G'}, {row[:9]}", "object": row % "H", "New York+1": "["}
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
    rows = files.read_raw_readings(spark, str(tmp_path)).collect()
    assert sorted(r.GISJOIN for r in rows if r.GISJOIN) == ["A", "B", "C"]
    broken = sorted(r.source_file for r in rows if r.broken)
    assert broken == sorted(f"{n}.json" for n in ("empty", "blank", "two", "listed", "tail", "cut", "object", "New York+1"))
    assert sum(r.source_file == "mixed.json" for r in rows) == 4  # what isn't a reading is rejected later, not lost


def test_a_json_file_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"GISJOIN": "G1", "aqi": 7}, 5]')
    (tmp_path / "b.json").write_text("[]")
    (tmp_path / "c.json").write_text('[{"GISJOIN": "G1"')  # cut off on purpose
    raw = files.read_raw_readings(spark, str(tmp_path))
    assert sorted((r.source_file, r.GISJOIN or "", r.broken) for r in raw.collect()) == [
        ("a.json", "", False), ("a.json", "G1", False), ("c.json", "", True)]
    plan = raw._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(ArrayType(StructType") == 1
