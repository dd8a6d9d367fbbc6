"""Export the standard reports as CSV files and verify them by reading them back."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, zeroifnull

from tripmart.functions.amounts import decimal_sum
from tripmart.models.fact import Star
from tripmart.operators.joins import union_all
from tripmart.periods import Period
from tripmart.reports.demand import busiest_hours, busiest_zones, weekly_rhythm
from tripmart.reports.duration import borough_speed, zone_durations
from tripmart.reports.revenue import borough_revenue, borough_tips
from tripmart.session import map_concurrently
from tripmart.sources.csv_files import read_export
from tripmart.storage.exports import export_file


@dataclass(frozen=True)
class Report:
    """A report definition, with a control total column to verify that its export is complete."""

    name: str
    run: Callable[..., DataFrame]
    control_column: str


STANDARD_REPORTS = (
    Report("top_pickup_zones", partial(busiest_zones, end="pu"), "trips"),
    Report("top_dropoff_zones", partial(busiest_zones, end="do"), "trips"),
    Report("revenue_by_borough", borough_revenue, "revenue_usd"),
    Report("tips_by_borough", borough_tips, "tips_usd"),
    Report("speed_by_band", borough_speed, "avg_mph"),
    Report("duration_percentiles", zone_durations, "trips"),
    Report("trips_by_dow_hour", weekly_rhythm, "trips"),
    Report("peak_hours", busiest_hours, "trips"),
)


def export_reports(
    star: Star, output_dir: str, period: Period | None = None
) -> DataFrame:
    """Write ``<report>.csv`` for each standard report, using ``period`` or the report's default.

    Returns each file's ``header``, ``row_count`` and ``control_total``, read back from the file.
    """
    spark = star.fact.sparkSession

    def export_report(report: Report) -> DataFrame:
        path = f"{output_dir}/{report.name}.csv"
        df = report.run(star, period=period) if period else report.run(star)
        export_file(df, path)
        return read_export(spark, path, dict(df.dtypes)).agg(
            lit(report.name).alias("report"),
            lit(spark.read.text(path).first().value).alias("header"),
            count("*").alias("row_count"),
            zeroifnull(decimal_sum(report.control_column)).alias("control_total"),
        )

    return union_all(map_concurrently(spark, export_report, STANDARD_REPORTS))
