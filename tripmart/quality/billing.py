"""Billing reconciliation checks for mismatched totals and unmatched refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from tripmart.functions.amounts import to_cents
from tripmart.models.staging import RIDE_COLUMNS

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def count_total_mismatches(staged: DataFrame) -> DataFrame:
    """Count totals above or below the sum of their charges, by service, vendor and file year.

    A trip with an out-of-range amount counts as neither and makes its group's net gap null.
    """
    gap = to_cents("total_amount") - sum(
        to_cents(f"coalesce({name}, 0)") for name in CHARGE_COLUMNS
    )
    return (
        staged.filter(isnotnull("total_amount"))
        .withColumn("gap", gap)
        .groupBy("service_type", "vendor_id", "year")
        .agg(
            count("*").alias("trips"),
            expr("count_if(gap > 0) AS above"),
            expr("count_if(gap < 0) AS below"),
            expr(
                "try_cast(if(any(gap IS NULL), NULL, sum(gap)) AS bigint) AS net_gap_cents"
            ),
        )
    )


def match_refunds(staged: DataFrame) -> DataFrame:
    """Count refunds, charges and unmatched refunds for each ride and amount that has a refund.

    Each charge offsets one refund, so comparing counts is enough and no row-level join is needed.
    """
    return (
        staged.filter("total_amount <> 0")
        .groupBy(*RIDE_COLUMNS, F.abs("total_amount").alias("amount"))
        .agg(
            expr("count_if(total_amount < 0) AS refunds"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("refunds > 0")
        .selectExpr("*", "greatest(refunds - charges, 0) AS unmatched")
    )
