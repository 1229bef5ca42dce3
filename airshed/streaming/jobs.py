"""Streaming jobs: validated appends, running aggregates, latest values and lateness.

Every job takes a streaming DataFrame of raw export rows (see
:func:`airshed.streaming.sources.export_stream`), output folders and a
checkpoint folder, runs until the available files are consumed, and leaves
its results in the output folders.  ``read_*`` functions read them back.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date, weekday_name
from airshed.operators import cleaning
from airshed.sources.keyed import KeyedTable

LATE_AFTER_MS = 2_592_000_000  # 30 days


def _run(writer, available_now: bool = True, interval: str = "1 minute"):
    """Starts the query.  An available-now run is awaited; a continuous one is returned running."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=interval).start()


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark keeps in a checkpoint; another checkpoint numbers its batches from 0 again."""
    text = spark.read.text(f"{checkpoint_dir}/metadata").first()[0]
    return json.loads(text)["id"]


def _write_batch(df: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Writes one batch's rows into a folder of its own; only a replay of that batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/stream-{stream}/batch-{batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        # rows of a plain table in the same folder belong to it too
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


# ---- validated append --------------------------------------------------------

def clean_readings_stream(stream: DataFrame, readings_dir: str, quarantine_dir: str, checkpoint_dir: str,
                          keep_source_file: bool = False, available_now: bool = True):
    """Validates arriving rows; valid rows go to ``readings_dir``, invalid ones to quarantine."""
    cols = ["gisjoin", "aqi", "epoch_ms"] + (["source_file"] if keep_source_file else [])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # both writes read the arriving files: a large batch held in between would not fit in memory
        stream_id = _stream_id(batch.sparkSession, checkpoint_dir)
        _write_batch(cleaning.valid_readings(batch, tuple(cols[3:])), readings_dir, stream_id, batch_id)
        _write_batch(cleaning.rejected_readings(batch), quarantine_dir, stream_id, batch_id)

    return _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir), available_now)


def read_clean_readings(spark: SparkSession, readings_dir: str, keep_source_file: bool = False) -> DataFrame:
    schema = "gisjoin string, aqi int, epoch_ms bigint" + (", source_file string" if keep_source_file else "")
    return _read_batches(spark, readings_dir, schema)


# ---- running aggregates --------------------------------------------------------

def _valid(stream: DataFrame) -> DataFrame:
    return cleaning.valid_readings(stream, ("source_file", "file_time"))


def weekday_profile_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Running weekday means; each batch rewrites the at most seven profile rows.

    The aggregate state lives in the checkpoint's state store, and no row is
    ever dropped for lateness, since the query has no watermark.
    """
    profile = (_valid(stream).groupBy(weekday_name(utc_date("epoch_ms")).alias("weekday"))
               .agg(F.avg("aqi").alias("avg_aqi")))
    table = KeyedTable(stream.sparkSession, table_dir, ["weekday"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        table.replace(rows, _stream_id(batch.sparkSession, checkpoint_dir), batch_id)
        rows.unpersist()

    return _run(profile.writeStream.outputMode("complete").foreachBatch(sink)
                .option("checkpointLocation", checkpoint_dir), available_now)


def yearly_means_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Running mean and count per county and year, merged into a keyed table.

    In update mode each batch emits only the county-years its rows touched,
    with totals over everything seen so far, so a late reading revises its
    old year and nothing else is rewritten.
    """
    means = (_valid(stream).groupBy("gisjoin", F.year(utc_date("epoch_ms")).alias("year"))
             .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))
    table = KeyedTable(stream.sparkSession, table_dir, ["gisjoin", "year"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        table.upsert(rows, _stream_id(batch.sparkSession, checkpoint_dir), batch_id)
        rows.unpersist()

    return _run(means.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint_dir), available_now)


def latest_reading_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """The newest reading per county: largest epoch, then largest AQI.

    The state keeps the maximum (epoch_ms, aqi) pair per county, so a late
    file with older readings can never replace a newer value.
    """
    latest = (_valid(stream).groupBy("gisjoin")
              .agg(F.max(F.struct("epoch_ms", "aqi")).alias("m"))
              .select("gisjoin", F.col("m.epoch_ms").alias("epoch_ms"), F.col("m.aqi").alias("aqi")))
    table = KeyedTable(stream.sparkSession, table_dir, ["gisjoin"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        table.upsert(rows, _stream_id(batch.sparkSession, checkpoint_dir), batch_id)
        rows.unpersist()

    return _run(latest.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint_dir), available_now)


def read_keyed(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    df = KeyedTable(spark, table_dir, []).read()
    return df if df is not None else spark.createDataFrame([], schema)


# ---- first alerts ---------------------------------------------------------------

ALERTS = "gisjoin string, date date, aqi int, source_file string, file_time timestamp"


def first_alerts_stream(stream: DataFrame, alerts_dir: str, checkpoint_dir: str, above: int = 150, available_now: bool = True):
    """One alert per county and UTC date, from the first export file with a reading above ``above``.

    Each batch is first cut down to one alert per county and date. The state store remembers each county and
    date that has had its alert, so a batch costs what its own high readings cost, however many alerts there
    were before. A batch that failed is run again from the state before it and overwrites what it wrote.
    """
    high = (_valid(stream).where(F.col("aqi") > above)
            .select("gisjoin", utc_date("epoch_ms").alias("date"), "aqi", "source_file", "file_time"))

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        return (rows.sort_values(["file_time", "source_file", "aqi"], ascending=[True, True, False])
                .drop_duplicates(["gisjoin", "date"]))

    def first_of_batch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [first(rows) for rows in parts]
        if found:
            yield first(pd.concat(found))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, alerts_dir, _stream_id(batch.sparkSession, checkpoint_dir), batch_id)

    # all rows of a county and date meet in one task, which sees them as a whole
    alerts = high.repartition("gisjoin", "date").mapInPandas(first_of_batch, ALERTS).dropDuplicates(["gisjoin", "date"])
    return _run(alerts.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint_dir), available_now)


def read_first_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return _read_batches(spark, alerts_dir, ALERTS)


# ---- daily means with a 30-day lateness bound ----------------------------------

def daily_means_watermark_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                 late_after_ms: int = LATE_AFTER_MS, available_now: bool = True):
    """Daily county means that leave out readings more than 30 days behind event time.

    Event time advances file by file: a reading is late when its epoch is
    more than ``late_after_ms`` below the largest valid epoch of all earlier
    files.  Spark's own watermark drops late rows without a trace and moves
    only between micro-batches, so the bound is kept here instead: the
    high-water mark after each batch is stored under ``out_dir/state``, and
    within a batch each file's bound comes from a running maximum over the
    batch's earlier files.  That gives the file-by-file answer while a
    micro-batch holds many files.  Late rows go to ``out_dir/late``; daily
    partial sums of kept rows go to ``out_dir/partials``; all three are
    written per batch id, so a replay overwrites its own output.
    """
    spark = stream.sparkSession
    state_dir, late_dir, part_dir = f"{out_dir}/state", f"{out_dir}/late", f"{out_dir}/partials"

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = _valid(batch)
        stream_id = _stream_id(spark, checkpoint_dir)
        # a replayed batch must not see the mark that it left itself
        prev = _read_batches(spark, state_dir, "high_water bigint, stream string, batch bigint").where(
            (F.col("stream") != stream_id) | (F.col("batch") < batch_id))
        before = prev.agg(F.max("high_water").alias("hw")).collect()[0]["hw"]
        # One row per export file of this batch; its size is bounded by the files per trigger.
        # Only these are held. The readings are read again for each output, so memory doesn't limit a batch.
        files = valid.groupBy("source_file").agg(F.max("epoch_ms").alias("fmax"), F.min("file_time").alias("file_time"))
        order = Window.orderBy("file_time", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        bounds = (files.withColumn("earlier", F.max("fmax").over(order))
                  .withColumn("bound", F.greatest(F.col("earlier"), F.lit(before).cast("bigint"))
                              - F.lit(late_after_ms))
                  .persist())
        tagged = (valid.join(F.broadcast(bounds.select("source_file", "bound")), "source_file", "left")
                  .withColumn("late", F.coalesce(F.col("epoch_ms") < F.col("bound"), F.lit(False))))
        _write_batch(tagged.where("late").select("gisjoin", "aqi", "epoch_ms", "source_file"),
                               late_dir, stream_id, batch_id)
        partial = tagged.where(~F.col("late")).groupBy("gisjoin", utc_date("epoch_ms").alias("date")).agg(
            F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum"), F.count(F.lit(1)).alias("readings"))
        _write_batch(partial, part_dir, stream_id, batch_id)
        high = bounds.agg(F.greatest(F.max("fmax"), F.lit(before).cast("bigint")).alias("high_water"),
                          F.lit(stream_id).alias("stream"), F.lit(batch_id).cast("bigint").alias("batch"))
        _write_batch(high.coalesce(1), state_dir, stream_id, batch_id)
        bounds.unpersist()

    return _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir), available_now)


def read_daily_means(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(spark, f"{out_dir}/partials", "gisjoin string, date date, aqi_sum bigint, readings bigint")
    return parts.groupBy("gisjoin", "date").agg(
        (F.sum("aqi_sum") / F.sum("readings")).alias("avg_aqi"), F.sum("readings").alias("readings"))


def read_late_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/late", "gisjoin string, aqi int, epoch_ms bigint, source_file string")
