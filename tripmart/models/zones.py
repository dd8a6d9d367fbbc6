"""The zone dimension and helpers for joining trips to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import surrogate_key
from tripmart.storage.warehouse import Table

DIM_ZONE = Table(
    "dim_zone",
    {"zone_sk": "string", "zone_id": "bigint", "borough": "string", "zone": "string"},
)


def build_dim_zone(zones: DataFrame) -> DataFrame:
    """Build one row per distinct ID and labels. The key uses only the ID, so renames keep it."""
    distinct_zones = zones.selectExpr(
        "locationid AS zone_id", "borough", "zone"
    ).distinct()
    return distinct_zones.select(
        surrogate_key({"zone_id": "bigint"}).alias("zone_sk"), "*"
    )


def with_zone_labels(df: DataFrame, dim_zone: DataFrame, end: str = "pu") -> DataFrame:
    """Add ``zone_id``, ``borough`` and ``zone`` for the pickup (pu) or drop-off (do) key.

    The left join fans out for zones with multiple labels. Unmatched rows are kept with nulls.
    """
    return df.join(
        dim_zone.withColumnRenamed("zone_sk", f"{end}_zone_sk"),
        f"{end}_zone_sk",
        "left",
    )


def with_unique_zone_labels(
    df: DataFrame, dim_zone: DataFrame, *prefixes: str
) -> DataFrame:
    """Add ``<prefix>_zone_id`` and ``<prefix>_borough`` for each prefix without join fan-out.

    A zone with multiple boroughs is assigned the one that sorts first.
    """
    unique_zones = dim_zone.groupBy("zone_sk").agg(F.min("zone_id"), F.min("borough"))
    for prefix in prefixes:
        lookup = unique_zones.toDF(
            f"{prefix}_zone_sk", f"{prefix}_zone_id", f"{prefix}_borough"
        )
        df = df.join(lookup, f"{prefix}_zone_sk", "left")
    return df
