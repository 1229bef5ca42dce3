"""The stream of arriving export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas

# Files per micro-batch.  Each batch's per-file bookkeeping is bounded by it.
DEFAULT_FILES_PER_BATCH = 1000


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                  fmt: str = "parquet") -> DataFrame:
    """Raw reading rows of the files arriving in ``landing_dir``.

    Rows carry GISJOIN, aqi, epoch_time, source_file and file_time.  Files
    are taken oldest first by modification time; ``maxFileAge`` is lifted so
    a backlog of old files is never skipped.
    """
    json = fmt == "json"
    reader = (spark.readStream.schema(schemas.RAW_READING if json else schemas.RAW_READING_WITH_FILE)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d")
              .option("latestFirst", False))
    if json:
        reader = reader.option("multiLine", True)
    df = reader.format(fmt).load(landing_dir)
    if json:  # the text of an export doesn't hold its own name
        df = df.select("*", F.col("_metadata.file_name").alias("source_file"),
                       F.col("_metadata.file_modification_time").alias("file_time"))
    return df.select(*[f.name for f in schemas.RAW_READING_WITH_FILE.fields])
