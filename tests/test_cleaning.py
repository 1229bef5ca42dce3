from pyspark.sql import functions as F

from airshed.operators import cleaning, csv_lines
from tests.helpers import raw

# Made-up export rows with every kind of defect the validator must catch.
ODD_ROWS = [
    ("G0100010", "42", "1577836800000", "f1"),
    ("G0100010", "42", "1577836800000", "f1"),      # exact repeat
    ("G0100010 ", "+7", "1577836800", "f2"),         # trailing space, sign, seconds
    (None, "5", "1577836800000", "f1"),              # missing key
    ("G0100020", None, "1577836800000", "f1"),       # null aqi
    ("G0100020", " 42", "1577836800000", "f1"),      # leading space
    ("G0100020", "42.5", "1577836800000", "f1"),     # decimal
    ("G0100020", "N/A", "1577836800000", "f1"),
    ("G0100020", "", "1577836800000", "f1"),
    ("G0100020", "-1", "1577836800000", "f1"),       # valid
    ("G0100020", "9999999999", "1577836800000", "f1"),  # beyond 32 bits
    ("G0100030", "10", None, "f1"),                  # null struct
    ("G0100030", "10", "", "f1"),
    ("G0100030", "10", "1577836800000.0", "f1"),
    ("G0100030", None, None, "f1"),                  # aqi is tested before epoch
]


def test_classify_reasons_and_values(spark):
    df = cleaning.classify(raw(spark, ODD_ROWS)).collect()
    reasons = [r["reason"] for r in df]
    assert reasons == [None, None, None, "missing_key", "bad_aqi", "bad_aqi", "bad_aqi", "bad_aqi",
                       "bad_aqi", None, "bad_aqi", "bad_epoch", "bad_epoch", "bad_epoch", "bad_aqi"]
    valid = [(r["gisjoin"], r["aqi"], r["epoch_ms"]) for r in df if r["reason"] is None]
    assert valid == [("G0100010", 42, 1577836800000), ("G0100010", 42, 1577836800000),
                     ("G0100010 ", 7, 1577836800), ("G0100020", -1, 1577836800000)]


def test_valid_plus_rejected_is_everything(spark):
    r = raw(spark, ODD_ROWS)
    assert cleaning.valid_readings(r).count() + cleaning.rejected_readings(r).count() == len(ODD_ROWS)


def test_state_from_file_and_exact_names(spark):
    feats = spark.createDataFrame([
        ("G1", ("Alder ", "Alder County"), "linkedGeometry_New York.json"),
        ("G2", (None, None), "linkedGeometry_Baja-Norte.json"),
        ("G2", (None, None), "linkedGeometry_Baja-Norte.json"),
        ("G3", ("Véldreford", "Véldreford Parish"), "linkedGeometry_Oro.json"),
    ], "GISJOIN string, properties struct<NAME10: string, NAMELSAD10: string>, source_file string")
    flat = cleaning.flatten_features(feats).collect()
    assert [tuple(r) for r in flat] == [
        ("G1", "New York", "Alder ", "Alder County"), ("G2", "Baja-Norte", None, None),
        ("G2", "Baja-Norte", None, None), ("G3", "Oro", "Véldreford", "Véldreford Parish")]
    assert cleaning.county_dimension(feats).count() == 3


def test_csv_line_rules(spark):
    # Made-up CSV lines covering blank, quoted, short, long and malformed records.
    lines = [
        (1, "f", "G1,42,1577836800000"), (2, "f", "G1,42,1577836800000\r"), (3, "f", ""), (4, "f", "\r"),
        (5, "f", '"G1",42,1577836800000'), (6, "f", "G1,None,1"), (7, "f", "G1,,1"), (8, "f", "G1,4.5,1"),
        (9, "f", "G1, 4,1"), (10, "f", "G1,4"), (11, "f", "G1,4,1,x"), (12, "f", ",4,1"), (13, "f", "G1,4,x"),
        (14, "f", '"G,1",4,1'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file string, line string")
    got = {r["line_id"]: r["reason"] for r in csv_lines.classify_lines(df).collect()}
    assert got == {1: None, 2: None, 5: None, 6: "bad_aqi", 7: "bad_aqi", 8: "bad_aqi", 9: "bad_aqi",
                   10: "field_count", 11: "field_count", 12: "bad_key", 13: "bad_epoch", 14: None}
    keys = {r["line_id"]: r["gisjoin"] for r in csv_lines.csv_readings(df).collect()}
    assert keys[5] == "G1" and keys[14] == "G,1"


def test_csv_lines_match_python_csv(spark, data_root):
    """Brute force: Python's csv module on every line of the stored table."""
    import csv
    import re
    from airshed.sources import tables
    lines = tables.csv_lines(spark, f"{data_root}/sf0.001")
    got = {r["line_id"]: (r["gisjoin"], r["aqi"], r["epoch_ms"]) for r in csv_lines.csv_readings(lines).collect()}
    expect = {}
    for r in lines.collect():
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if body == "":
            continue
        fields = next(csv.reader([body]))
        if len(fields) != 3 or fields[0] == "":
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", fields[1]) or not re.fullmatch(r"[+-]?[0-9]+", fields[2]):
            continue
        a, e = int(fields[1]), int(fields[2])
        if -2**31 <= a < 2**31 and -2**63 <= e < 2**63:
            expect[r["line_id"]] = (fields[0], a, e)
    assert got == expect
    rejects = csv_lines.csv_rejects(lines).count()
    blanks = lines.where(F.regexp_replace("line", "\r$", "") == "").count()
    assert len(got) + rejects + blanks == lines.count()


def test_validation_parses_each_text_only_a_few_times(spark):
    r = raw(spark, ODD_ROWS)
    valid, rejected = (f(r)._jdf.queryExecution().optimizedPlan().toString()
                       for f in (cleaning.valid_readings, cleaning.rejected_readings))
    filters = [next(line for line in p.splitlines() if "Filter" in line) for p in (valid, rejected)]
    # once for the printed number and once for the other forms, which few rows reach
    assert [f.count("as int)") for f in filters] == [2, 2]
    assert [f.count("as bigint)") for f in filters] == [2, 2]
    assert valid.count("as int)") == valid.count("as bigint)") == 3
