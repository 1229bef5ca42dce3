"""Model jobs: seasonal county clusters and the weekly AQI forecast."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from airshed.operators import models, trends
from airshed.plans.inputs import readings
from airshed.session import checkpoint_root, work_dir


def county_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    checkpoint_root(spark)
    return models.profile_clusters(models.seasonal_profiles(readings(spark, tables_dir)), k)


def weekly_forecast_job(spark: SparkSession, tables_dir: str, model_path: str,
                        last_train_year: int = 2021, year: int = 2022) -> DataFrame:
    """Fits on years up to ``last_train_year``, saves the model, and forecasts ``year``."""
    feats = models.forecast_features(trends.weekly_means(readings(spark, tables_dir)))
    model = models.fit_forecaster(feats, last_train_year)
    model.write().overwrite().save(model_path)
    return models.forecast(PipelineModel.load(model_path), feats, year)


def weekly_aqi_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_forecast_job(spark, tables_dir, work_dir(spark, "weekly_forecast") + "/model")
