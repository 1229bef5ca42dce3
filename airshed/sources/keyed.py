"""A keyed Parquet table that is replaced by versions, for upserts.

Each merge writes a complete new version folder ``v<N>`` and then appends a row to the version
log. The highest version in the log is the table. Nothing that readers use is ever overwritten, so
a crash at any point leaves the last complete version in place. A log row also names the stream
and batch that were merged, so a replayed batch changes nothing, while the first batch of another
stream counts as new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version int, stream string, batch long"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/_versions")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return self.spark.createDataFrame([], _LOG)
            raise

    def version(self) -> int | None:
        return self._log().agg(F.max("version")).first()[0]

    def last_batch(self, stream: str) -> int:
        """The last batch merged from ``stream``, or -1."""
        last = self._log().where(F.col("stream") == stream).agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def read(self) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/v{v}")

    def upsert(self, rows: DataFrame, stream: str | None = None, batch: int | None = None) -> None:
        """Replaces rows whose key is in ``rows`` and adds new keys.

        A batch that was already merged from the same stream is left out.
        """
        current = self.read()
        if current is not None:
            rows = current.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows)
        self.replace(rows, stream, batch)

    def replace(self, rows: DataFrame, stream: str | None = None, batch: int | None = None) -> None:
        """Replaces the whole table with ``rows``."""
        if stream is not None and batch <= self.last_batch(stream):
            return
        v = (self.version() or 0) + 1
        # what an interrupted merge left of this version was never in the log
        rows.write.mode("overwrite").parquet(f"{self.path}/v{v}")
        (self.spark.createDataFrame([(v, stream, batch)], _LOG).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_versions"))
