"""Row lineage and reconciliation from source files through the warehouse layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    row_number,
)

from tripmart.models.staging import rename_bronze
from tripmart.operators.joins import union_all
from tripmart.operators.ranking import share_of_group
from tripmart.periods import VALID_PICKUP_PERIOD
from tripmart.schemas import MONTH_KEY, Service


def count_fact_trips(fact: DataFrame) -> DataFrame:
    """Count deduplicated trips per service and file month."""
    return fact.groupBy(*MONTH_KEY).agg(count("*").alias("trips"))


def reconcile_layers(bronze: Mapping[Service, DataFrame], fact: DataFrame) -> DataFrame:
    """Break down monthly bronze counts into unlabelled, out-of-window, duplicate and fact rows."""
    has_file_month = expr("year IS NOT NULL AND month IS NOT NULL")
    is_in_window = VALID_PICKUP_PERIOD.contains().eqNullSafe(True)
    bronze_df = union_all(
        rename_bronze(trips, service) for service, trips in bronze.items()
    )
    bronze_counts = bronze_df.groupBy(*MONTH_KEY).agg(
        count("*").alias("bronze_rows"),
        count_if(~has_file_month).alias("unlabelled"),
        count_if(has_file_month & ~is_in_window).alias("out_of_window"),
    )
    return bronze_counts.join(count_fact_trips(fact), MONTH_KEY, "left").selectExpr(
        *bronze_counts.columns,
        "bronze_rows - unlabelled - out_of_window - coalesce(trips, 0) AS duplicates",
        "coalesce(trips, 0) AS fact_rows",
    )


def trace_load_runs(staged_df: DataFrame) -> DataFrame:
    """Return one row per month and load run. ``runs_in_month`` > 1 indicates overlapping loads."""
    url_stats = staged_df.groupBy(*MONTH_KEY, "run_id", "source_url").agg(
        count("*").alias("rows"),
        F.min("ingest_ts").alias("first"),
        F.max("ingest_ts").alias("last"),
        count_if(isnull("ingest_ts")).alias("bad"),
    )
    run_stats = url_stats.groupBy(*MONTH_KEY, "run_id").agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_ingest_ts"),
        F.max("last").alias("last_ingest_ts"),
        F.sum("bad").alias("bad_ingest_rows"),
        count("source_url").alias("source_urls"),
    )
    month_window = Window.partitionBy(*MONTH_KEY)
    recency_window = month_window.orderBy(
        desc_nulls_last("last_ingest_ts"), desc_nulls_last("run_id")
    )
    return run_stats.withColumns(
        {
            "runs_in_month": count("*").over(month_window),
            "is_latest": row_number().over(recency_window) == 1,
        }
    )


def measure_completeness(staged_df: DataFrame) -> DataFrame:
    """Count the days in each file month with no pickups or under 25% of the daily mean.

    This detects partial loads, which the load audit reports as OK because the month has rows.
    """
    is_in_file_month = "year(pickup_datetime) = year AND month(pickup_datetime) = month"
    valid_df = staged_df.filter("year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12")
    by_day = valid_df.groupBy(
        *MONTH_KEY, expr(f"if({is_in_file_month}, day(pickup_datetime), NULL) AS day")
    )
    # collect_list is safe here: a file has at most 31 daily counts.
    by_month = by_day.count().groupBy(*MONTH_KEY)
    by_month = by_month.agg(expr("collect_list(nvl2(day, count, NULL)) AS daily"))
    return by_month.selectExpr(
        *MONTH_KEY,
        "aggregate(daily, 0L, (total, count) -> total + count) AS trips",
        "day(last_day(make_date(year, month, 1))) AS days",
        "days - size(daily) AS empty_days",
        "size(filter(daily, count -> count * 4 * days < trips)) AS thin_days",
    )


def measure_lateness(staged_df: DataFrame) -> DataFrame:
    """Count each file's trips by the lag, in months, from pickup month to file month."""
    months_late = expr(
        "year * 12L + month - year(pickup_datetime) * 12L - month(pickup_datetime) AS months_late"
    )
    counts = staged_df.groupBy(*MONTH_KEY, months_late).agg(count("*").alias("trips"))
    return counts.withColumn("file_share", share_of_group("trips", MONTH_KEY))
