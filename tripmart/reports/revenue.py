"""Revenue reports. Amounts are summed as decimals, so results do not depend on row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    when,
    zeroifnull,
)

from tripmart.functions.amounts import (
    as_double,
    decimal_difference,
    decimal_sum,
    exact_sum,
    rounded_ratio,
)
from tripmart.models.codes import PAYMENT, RATE
from tripmart.models.fact import Star
from tripmart.models.zones import with_zone_labels, with_unique_zone_labels
from tripmart.operators.ranking import nulls_last, share_of_group
from tripmart.periods import REPORT_YEAR, WHOLE_YEAR, Period
from tripmart.schemas import MONTH_COLUMNS, MONTH_KEY
from tripmart.storage.warehouse import Table

REVENUE_ROLLUP = Table(
    "revenue_rollup",
    {
        "depth": "int",
        **MONTH_COLUMNS,
        "borough": "string",
        "trips": "bigint",
        "revenue_usd": "double",
        "pickup_zones": "bigint",
    },
)


def borough_revenue(star: Star, period: Period = REPORT_YEAR) -> DataFrame:
    """Return revenue by pickup borough and file month."""
    totals = _sum_by_borough(star, period, revenue_usd="total_amount")
    revenue = totals.withColumn("revenue_usd", as_double("revenue_usd"))
    return revenue.orderBy(*nulls_last("year", "month", "borough"))


def borough_tips(star: Star, period: Period = WHOLE_YEAR) -> DataFrame:
    """Return gross and net revenue, tips and tip percentage by pickup borough and file month.

    The percentage is null if either gross revenue or total tips is zero.
    """
    totals = _sum_by_borough(
        star, period, revenue_gross_usd="total_amount", tips_usd="tip_amount"
    )
    tip_pct = rounded_ratio("tips_usd", "revenue_gross_usd", factor=100)
    derived_cols = {
        "revenue_gross_usd": as_double("revenue_gross_usd"),
        "tips_usd": as_double("tips_usd"),
        "revenue_net_ex_tip_usd": decimal_difference("revenue_gross_usd", "tips_usd"),
        "tip_pct": when(col("tips_usd") != 0, tip_pct),
    }
    tips = totals.fillna(0, "tips_usd").withColumns(derived_cols)
    return tips.orderBy(*nulls_last("year", "month", "borough"))


def _sum_by_borough(star: Star, period: Period, **measures: str) -> DataFrame:
    by_zone = (
        star.fact.filter(period.contains())
        .groupBy("pu_zone_sk", "year", "month")
        .agg(*(exact_sum(column).alias(name) for name, column in measures.items()))
    )
    by_borough = with_zone_labels(by_zone, star.dim_zone).groupBy(
        "borough", "year", "month"
    )
    return by_borough.agg(*(exact_sum(name).alias(name) for name in measures))


def payment_shares(star: Star) -> DataFrame:
    """Break down trips, revenue and tips by service, file year, payment type and rate code."""
    totals = star.fact.groupBy(
        "service_type", "year", PAYMENT.key_column, RATE.key_column
    ).agg(
        count("*").alias("trips"),
        decimal_sum("total_amount").alias("revenue_usd"),
        zeroifnull(decimal_sum("tip_amount")).alias("tips_usd"),
    )
    return totals.select(
        "service_type",
        "year",
        PAYMENT.key_description().alias("payment_desc"),
        RATE.key_description().alias("ratecode_desc"),
        "trips",
        share_of_group("trips", ["service_type", "year"]).alias("trip_share"),
        "revenue_usd",
        "tips_usd",
    )


def revenue_subtotals(star: Star) -> DataFrame:
    """Roll up trips and revenue by service, year, month and pickup borough.

    ``depth`` is the number of grouping columns in use, from 0 (the grand total) to 4.
    """
    by_zone = star.fact.groupBy(*MONTH_KEY, "pu_zone_sk").agg(
        count("*").alias("trips"), exact_sum("total_amount").alias("revenue_usd")
    )
    return (
        with_unique_zone_labels(by_zone, star.dim_zone, "pu")
        .withColumnRenamed("pu_borough", "borough")
        .rollup(*MONTH_KEY, "borough")
        .agg(
            (4 - bit_count(grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            decimal_sum("revenue_usd").alias("revenue_usd"),
            count_distinct("pu_zone_sk").alias("pickup_zones"),
        )
        .select(*REVENUE_ROLLUP.columns)
    )
