"""Shared pieces of the DuckDB reference SQL that the tests compare queries with.

The statements read views named after the stored tables (``aqi_raw``,
``county_features``, ``aqi_csv_lines``).  ``VALID`` selects the readings
that pass validation, with typed values and the UTC date ``d``.
"""

VALID = """
WITH valid AS (
  SELECT GISJOIN AS gisjoin, CAST(aqi AS INTEGER) AS aqi,
         CAST(epoch_time."$numberLong" AS BIGINT) AS epoch_ms, source_file, file_time
  FROM aqi_raw
  WHERE GISJOIN IS NOT NULL
    AND regexp_full_match(aqi, '[+-]?[0-9]+') AND TRY_CAST(aqi AS INTEGER) IS NOT NULL
    AND regexp_full_match(epoch_time."$numberLong", '[+-]?[0-9]+')
    AND TRY_CAST(epoch_time."$numberLong" AS BIGINT) IS NOT NULL
),
r AS (
  SELECT *, CAST(epoch_ms(epoch_ms) AS DATE) AS d FROM valid
),
dim AS (
  SELECT DISTINCT GISJOIN AS gisjoin,
         regexp_extract(source_file, '^linkedGeometry_(.*)\\.json$', 1) AS state,
         properties.NAME10 AS county, properties.NAMELSAD10 AS county_full
  FROM county_features
)
"""

# US week of date d: the week's Saturday, its day of year, and its year.
US_SAT = "(d + CAST(6 - dayofweek(d) AS INTEGER))"
US_WEEK = f"CAST((dayofyear({US_SAT}) - 1) // 7 + 1 AS INTEGER)"
US_WEEK_YEAR = f"CAST(year({US_SAT}) AS INTEGER)"
