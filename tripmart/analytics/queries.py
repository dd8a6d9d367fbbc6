"""Predefined queries for sketches and the zone network."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import network
from tripmart.ingest.grid import FileMonth
from tripmart.models.fact import derive_star
from tripmart.models.staging import stage_all
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank centrality in the trip network."""
    return network.rank_zones(derive_star(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times as shortest paths over common routes, covering rare zone pairs too."""
    return network.compute_travel_times(derive_star(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by following each zone's most common destination."""
    return network.compute_catchments(derive_star(spark, data_dir))
