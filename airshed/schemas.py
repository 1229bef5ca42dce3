"""Declared schemas of every input and stored table.

Schemas are declared once and passed to readers, so nothing is inferred.
AQI values and epochs of the raw export are read as text: a JSON reader
rejects ``"7"`` for an integer field, while a string field accepts both
``7`` and ``"7"``.  Geometry is left out of the feature schema on purpose,
so it is never parsed.
"""

from pyspark.sql import types as T

RAW_READING = T.StructType([
    T.StructField("GISJOIN", T.StringType()),
    T.StructField("aqi", T.StringType()),
    T.StructField("epoch_time", T.StructType([T.StructField("$numberLong", T.StringType())])),
])

RAW_READING_WITH_FILE = T.StructType(RAW_READING.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

RAW_FEATURE = T.StructType([
    T.StructField("GISJOIN", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("NAME10", T.StringType()),
        T.StructField("NAMELSAD10", T.StringType()),
    ])),
])

RAW_FEATURE_WITH_FILE = T.StructType(RAW_FEATURE.fields + [T.StructField("source_file", T.StringType())])

CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("gisjoin", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("epoch_ms", T.LongType()),
])

LOCATIONS = T.StructType([
    T.StructField("gisjoin", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("county_full", T.StringType()),
])

YEARLY_MEANS = T.StructType([
    T.StructField("gisjoin", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_aqi", T.DoubleType()),
])

WEEKLY_MEANS = T.StructType([
    T.StructField("gisjoin", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("avg_aqi", T.DoubleType()),
])
