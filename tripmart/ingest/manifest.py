"""Build the manifest, which records file availability and location for each month of a grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from tripmart.ingest.grid import BACKFILL, PUBLISHER_URL, MonthGrid, file_name, file_url
from tripmart.operators.dedup import keep_latest
from tripmart.quality.contracts import Contract, enforce_contract
from tripmart.schemas import MONTH_COLUMNS, MONTH_KEY
from tripmart.sources.landing import LandingFolder
from tripmart.sources.literals import literal_table

MANIFEST_COLUMNS = {
    **MONTH_COLUMNS,
    "url": "string",
    "has_parquet": "boolean",
    "http_status": "int",
    "content_length": "bigint",
    "checked_at": "string",
    "notes": "string",
}


def is_available(strict: bool = False) -> Column:
    """Check whether a probe returned HTTP 200. In strict mode, zero-byte files are unavailable."""
    is_ok = col("http_status").eqNullSafe(200)
    return is_ok & expr("coalesce(content_length > 0, true)") if strict else is_ok


def availability_notes(strict: bool = False) -> Column:
    """Return the reason a file is unavailable, or null if it is available.

    In strict mode, HTTP 403 is reported as forbidden rather than missing.
    """
    status = col("http_status")
    return (
        when(is_available(strict), None)
        .when(status.isNull(), concat_ws("", lit("error:"), "error_type"))
        .when(status == 403, "forbidden" if strict else "missing")
        .when(status == 404, "missing")
        .otherwise(format_string("unexpected_status_%d", status))
    )


def build_manifest(
    probes: DataFrame,
    grid: MonthGrid = BACKFILL,
    strict: bool = False,
    base_url: str = PUBLISHER_URL,
) -> DataFrame:
    """Build the manifest from each month's latest probe, marking unprobed months as missing.

    The result is validated before it is returned: one row per month of the grid (264 by default),
    the expected schema, and a URL in every row.
    """
    normalized_probes = probes.withColumns(
        {
            "service_type": lower(trim("service_type")),
            "content_length": col("content_length").try_cast("bigint"),
        }
    )
    latest_probes = keep_latest(
        normalized_probes, MONTH_KEY, ["checked_at", "probe_id"]
    )
    notes = when(isnull("probe_id"), "missing").otherwise(availability_notes(strict))
    new_columns = {
        "url": file_url(base_url),
        "has_parquet": is_available(strict),
        "notes": notes,
    }
    months = grid.table(probes.sparkSession).join(latest_probes, MONTH_KEY, "left")
    manifest = months.withColumns(new_columns).selectExpr(*MANIFEST_COLUMNS)
    enforce_contract(
        "manifest", manifest, Contract(MANIFEST_COLUMNS, "url", row_count=grid.size)
    )
    return manifest


def list_landed_files(landing: LandingFolder, grid: MonthGrid = BACKFILL) -> DataFrame:
    """Report each month's availability from the landing folder listing, without opening files.

    Non-empty files get status 200; empty or missing files get 404.
    """
    names = {name for service in grid.services for name in landing.file_names(service)}
    sizes = [
        (name, landing.size(name))
        for name in names & {month.file_name for month in grid}
    ]
    columns = {"file_name": "string", "content_length": "bigint"}
    listing = literal_table(landing.spark, columns, sizes)
    return (
        grid.table(landing.spark)
        .withColumn("file_name", file_name())
        .join(listing.filter("content_length > 0"), "file_name", "left")
        .selectExpr(
            *MONTH_KEY,
            "file_name",
            "content_length IS NOT NULL AS has_parquet",
            "if(has_parquet, 200, 404) AS http_status",
            "content_length",
            "if(has_parquet, NULL, 'missing') AS notes",
        )
    )
