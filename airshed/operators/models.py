"""Learned views of the county series: seasonal-profile clusters and a weekly forecast.

Both use Spark ML on small derived tables: one row per county for the
clusters and one row per county-week for the forecast, built by the same
grouped aggregates and county-partitioned windows as the other jobs.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date

MONTHS = list(range(1, 13))
MONTH_COLS = [f"m{m:02d}" for m in MONTHS]


def seasonal_profiles(readings: DataFrame) -> DataFrame:
    """Per county covering all 12 months with a positive overall mean: monthly means / overall mean."""
    by_month = (readings.groupBy("gisjoin", F.month(utc_date("epoch_ms")).alias("month"))
                .agg(F.sum(F.col("aqi").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n")))
    wide = (by_month.groupBy("gisjoin").pivot("month", MONTHS)
            .agg(F.first(F.col("s") / F.col("n"))))
    totals = by_month.groupBy("gisjoin").agg((F.sum("s") / F.sum("n")).alias("overall"),
                                             F.count(F.lit(1)).alias("months"))
    j = wide.join(totals, "gisjoin").where((F.col("months") == 12) & (F.col("overall") > 0))
    return j.select("gisjoin", *[(F.col(str(m)) / F.col("overall")).alias(c) for m, c in zip(MONTHS, MONTH_COLS)])


def _nearest(centers: list[list[float]]):
    """Index of the nearest center, as an expression over the month columns."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(MONTH_COLS, center)) for center in centers]
    arr = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    return F.array_min(arr).getField("i")


def _centroids(assigned: DataFrame, k: int) -> list[list[float]] | None:
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in MONTH_COLS]).collect()
    if len(rows) < k:
        return None
    by = {r["cluster"]: [r[c] for c in MONTH_COLS] for r in rows}
    return [by[i] for i in range(k)]


def profile_clusters(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Clusters counties by seasonal shape with k-means, refined to a fixed point.

    Spark ML's k-means gives the first assignment.  Lloyd steps then run
    until no county changes cluster, so every county ends nearest to the
    mean of its own cluster.  Only the k centers (12 numbers each) come to
    Spark's driver between steps.
    """
    profiles = profiles.checkpoint()  # one row per county; every step below reads it again
    k = min(k, profiles.select(*MONTH_COLS).distinct().count())
    for attempt in count():
        assembled = VectorAssembler(inputCols=MONTH_COLS, outputCol="features").transform(profiles)
        model = KMeans(k=k, seed=seed + attempt, maxIter=100, tol=0.0, featuresCol="features",
                       predictionCol="cluster").fit(assembled)
        assigned = model.transform(assembled).select("gisjoin", *MONTH_COLS, F.col("cluster").cast("int"))
        assigned = assigned.checkpoint()
        while True:
            centers = _centroids(assigned, k)
            if centers is None:
                break
            moved = assigned.withColumn("next", _nearest(centers).cast("int"))
            moved = moved.checkpoint()
            if moved.where(F.col("next") != F.col("cluster")).limit(1).count() == 0:
                return assigned.select("gisjoin", "cluster")
            assigned = moved.select("gisjoin", *MONTH_COLS, F.col("next").alias("cluster"))


FORECAST_FEATURES = ["lag1", "mean4", "mean13", "mean52", "mean_all", "season"]


def forecast_features(weekly: DataFrame) -> DataFrame:
    """Per county-week, features from that county's earlier observed weeks only.

    ``season`` is the county's mean of the same week number in earlier
    years; it falls back to the expanding mean when there is none.
    """
    w = Window.partitionBy("gisjoin").orderBy("year", "week")
    ws = Window.partitionBy("gisjoin", "week").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    f = (weekly
         .withColumn("lag1", F.lag("avg_aqi").over(w))
         .withColumn("mean4", F.avg("avg_aqi").over(w.rowsBetween(-4, -1)))
         .withColumn("mean13", F.avg("avg_aqi").over(w.rowsBetween(-13, -1)))
         .withColumn("mean52", F.avg("avg_aqi").over(w.rowsBetween(-52, -1)))
         .withColumn("mean_all", F.avg("avg_aqi").over(w.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("season", F.avg("avg_aqi").over(ws)))
    return f.withColumn("season", F.coalesce("season", "mean_all"))


def fit_forecaster(features: DataFrame, last_train_year: int = 2021) -> PipelineModel:
    """Least-squares model of the weekly mean on the features, fitted on years up to ``last_train_year``."""
    train = features.where((F.col("year") <= last_train_year) & F.col("lag1").isNotNull())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="avg_aqi", predictionCol="predicted",
                         regParam=0.0, elasticNetParam=0.0, solver="normal"),
    ])
    return pipe.fit(train)


def forecast(model: PipelineModel, features: DataFrame, year: int = 2022) -> DataFrame:
    targets = features.where((F.col("year") == year) & F.col("lag1").isNotNull())
    return model.transform(targets).select("gisjoin", "year", "week", "predicted")
