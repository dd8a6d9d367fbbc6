"""Data profiling metrics that show where and when quality issues occur."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
)

from tripmart.quality.checks import Thresholds
from tripmart.quality.quarantine import is_below_bound
from tripmart.schemas import MONTH_KEY

MONITORED_COLUMNS = (
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_clean",
    "total_amount_clean",
)
NULL_RATE_THRESHOLDS = Thresholds(warn=0.2, error=0.5, relative=True)


def discard_rates(silver: DataFrame) -> DataFrame:
    """Return the percentage of trips with invalid distance or total, per file month and service."""
    is_discarded = is_below_bound("trip_distance") | is_below_bound("total_amount")
    counts = silver.groupBy("year", "month", "service_type").agg(
        count("*").alias("trips"), count_if(is_discarded).alias("discarded")
    )
    return counts.selectExpr("*", "100 * discarded / trips AS discarded_pct")


def missing_values_by_month(
    silver: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    thresholds: Thresholds = NULL_RATE_THRESHOLDS,
) -> DataFrame:
    """Return the null rate and its threshold status for each monthly file and column."""
    counts = silver.groupBy(*MONTH_KEY).agg(
        count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    by_column = counts.unpivot(
        [*MONTH_KEY, "row_count"], list(columns), "column_name", "failures"
    )
    return by_column.select(
        *MONTH_KEY,
        "column_name",
        "row_count",
        "failures",
        expr("failures / row_count AS failure_share"),
        thresholds.status().alias("status"),
    )


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts, min and max per group and numeric column.

    Values are pre-aggregated before the shuffle, so the distinct count never collects a whole
    group in one task.
    """
    values = df.select(
        *group_cols, posexplode(array(*columns)).alias("position", "value")
    )
    profiles = (
        values.groupBy(
            *group_cols, "position", col("value").cast("double").alias("value")
        )
        .count()
        .groupBy(*group_cols, "position")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    labeled = profiles.withColumn("position", get(lit(list(columns)), "position"))
    return labeled.withColumnRenamed("position", "column_name")
