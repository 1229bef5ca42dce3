"""Stored readings and means from which whole export files can be withdrawn.

Readings lie in folders by a hash of their export file, so a withdrawal rewrites only the folders of
the files withdrawn. Means are stored with the sum and count behind them, so they are corrected
without reading other files. Each change writes new folders and then one row of the log, which names
all folders that make up the tables. A withdrawal that stopped halfway has therefore changed nothing,
and running it again finishes it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import us_week, us_week_year, utc_date

# Folders that the readings are spread over.
PARTS = 64
_LOG = "version int, readings map<int, string>, weekly string, yearly string"
_READINGS = "gisjoin string, aqi int, epoch_ms long, source_file string"
WEEK, YEAR = ["gisjoin", "year", "week"], ["gisjoin", "year"]


def _part() -> Column:
    return F.pmod(F.hash("source_file"), F.lit(PARTS)).alias("part")


def _totals(readings: DataFrame, keys: list[str]) -> DataFrame:
    day = utc_date("epoch_ms")
    periods = [us_week_year(day).alias("year"), us_week(day).alias("week")] if "week" in keys else [F.year(day).alias("year")]
    return readings.groupBy("gisjoin", *periods).agg(F.sum("aqi").alias("total"), F.count("*").alias("readings"))


class ExportStore:
    """Readings with their export file, and their weekly and yearly means, in a folder of one writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _now(self) -> Row:
        """The last row of the log; version 0, without folders, before anything is stored."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/log").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return Row(version=0, readings={}, weekly=None, yearly=None)
            raise

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _READINGS)
        return self.spark.read.schema(_READINGS).parquet(*[f"{self.path}/{f}" for f in folders])

    def _write(self, table: DataFrame, name: str) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        table.write.parquet(f"{self.path}/{folder}")
        return folder

    def _write_readings(self, readings: DataFrame) -> dict[int, str]:
        """Writes the rows in folders by part, and returns the folder of each part that has rows."""
        folder = f"readings/{uuid.uuid4().hex}"
        placed = readings.select("*", _part())
        placed.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(f"{_READINGS}, part int").parquet(f"{self.path}/{folder}")
        return {r.part: f"{folder}/part={r.part}" for r in written.select("part").distinct().collect()}

    def _log(self, version: int, readings: dict[int, str], weekly: str, yearly: str) -> None:
        self.spark.createDataFrame([(version, readings, weekly, yearly)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def store(self, readings: DataFrame) -> None:
        """Stores valid readings (gisjoin, aqi, epoch_ms, source_file) in place of any stored before."""
        parts = self._write_readings(readings.select("gisjoin", "aqi", "epoch_ms", "source_file"))
        stored = self._read(list(parts.values()))
        self._log(self._now().version + 1, parts, self._write(_totals(stored, WEEK), "weekly"), self._write(_totals(stored, YEAR), "yearly"))

    def readings(self) -> DataFrame:
        return self._read(list(self._now().readings.values()))

    def _stored_totals(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def weekly_means(self) -> DataFrame:
        return self._stored_totals(self._now().weekly).select(*WEEK, (F.col("total") / F.col("readings")).alias("avg_aqi"))

    def yearly_means(self) -> DataFrame:
        return self._stored_totals(self._now().yearly).select(*YEAR, (F.col("total") / F.col("readings")).alias("avg_aqi"))

    def withdraw(self, source_files: list[str]) -> DataFrame:
        """Removes the readings of these files and corrects the means; returns the county-years that lost readings.

        ``removed`` and ``readings`` count those withdrawn and left; the means are those before and after.
        Files that aren't stored, or no longer, change nothing.
        """
        now = self._now()
        named = self.spark.createDataFrame([(f,) for f in source_files], "source_file string")
        touched = {r.part for r in named.select(_part()).collect()} & set(now.readings)
        rows = self._read([now.readings[p] for p in touched])
        withdrawn = F.coalesce(F.col("source_file").isin(source_files), F.lit(False))
        lost = rows.where(withdrawn)
        yearly = self._stored_totals(now.yearly)
        changes = (_totals(lost, YEAR).select(*YEAR, F.col("total").alias("lost"), F.col("readings").alias("removed")).join(yearly, YEAR)
                   .select(*YEAR, "removed", (F.col("readings") - F.col("removed")).alias("readings"),
                           (F.col("total") / F.col("readings")).alias("avg_aqi_before"),
                           F.when(F.col("readings") > F.col("removed"), (F.col("total") - F.col("lost")) / (F.col("readings") - F.col("removed"))).alias("avg_aqi")))
        if lost.isEmpty():
            return changes
        kept = self._write_readings(rows.where(~withdrawn))
        parts = {p: f for p, f in now.readings.items() if p not in touched} | kept
        means = [self._write(self._less(self._stored_totals(folder), _totals(lost, keys), keys), name)
                 for folder, keys, name in ((now.weekly, WEEK, "weekly"), (now.yearly, YEAR, "yearly"))]
        self._log(now.version + 1, parts, *means)
        return changes

    @staticmethod
    def _less(stored: DataFrame, lost: DataFrame, keys: list[str]) -> DataFrame:
        """Stored totals less those lost; a period without readings goes."""
        negative = lost.select(*keys, (-F.col("total")).alias("total"), (-F.col("readings")).alias("readings"))
        return (stored.unionByName(negative).groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))
                .where("readings > 0"))
