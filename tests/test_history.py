"""County names and codes by date, on made-up periods."""

import datetime as dt

from airshed.operators.history import named_by_date
from tests.helpers import ms, readings


def test_readings_get_the_code_and_name_of_their_date(spark):
    day = dt.date
    periods = [(1, "A", "Ash", day(2000, 1, 1), None), (1, "B", "Birch", day(2010, 1, 1), day(2020, 1, 1)), (1, "B", "Birch", day(2010, 1, 1), day(2020, 1, 1)),
               (2, "C", "Cedar", day(2000, 1, 1), day(2005, 1, 1)), (3, "C", "Fir", day(2006, 1, 1), None)]
    table = spark.createDataFrame(periods, "county_id int, gisjoin string, county string, valid_from date, valid_to date")
    cases = [("A", ms(2009, 12, 31), "A", "Ash"), ("B", ms(2009, 12, 31, 86_399_999), "A", "Ash"), ("A", ms(2010, 1, 1), "B", "Birch"), ("A", ms(2010, 1, 1), "B", "Birch"),
             ("B", ms(2020, 1, 1), None, None), ("A", ms(1999, 12, 31), None, None), ("C", ms(2007, 1, 1), "C", "Fir"), ("C", ms(2001, 1, 1), None, None), ("Z", 0, None, None)]
    found = named_by_date(readings(spark, [(g, 5, t) for g, t, _, _ in cases]), table).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted([tuple(r) for r in found], key=key) == sorted([(g, 5, t, code, name) for g, t, code, name in cases], key=key)
