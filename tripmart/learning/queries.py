"""Predefined queries for the ML models. Trained models are saved under ``target``."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning.anomalies import score_anomalies
from tripmart.learning.forecast import backtest_forecast
from tripmart.learning.regression import DURATION_MODEL, TIP_MODEL, TripRegression
from tripmart.learning.rhythms import cluster_zones
from tripmart.models.fact import derive_star
from tripmart.storage.versions import next_version
from tripmart.storage.warehouse import Warehouse


def trip_duration_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the trip duration model on pickups before October 2019 and score later trips."""
    return _backtest(
        DURATION_MODEL, derive_star(spark, data_dir).fact, Warehouse(spark, target)
    )


def tip_amount_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the card tip model on pickups before October 2019 and score later trips."""
    return _backtest(
        TIP_MODEL, derive_star(spark, data_dir).fact, Warehouse(spark, target)
    )


def _backtest(
    model: TripRegression, fact: DataFrame, warehouse: Warehouse
) -> DataFrame:
    with next_version(
        warehouse.files, f"{warehouse.root}/learned/{model.target}"
    ) as version_dir:
        return model.backtest(fact, f"{version_dir}/model")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for four weeks of December 2019."""
    return backtest_forecast(derive_star(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pickup zones into four clusters by their hourly demand profile."""
    return cluster_zones(derive_star(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip by how unusual its combination of distance, duration and total amount is."""
    return score_anomalies(derive_star(spark, data_dir).fact)
