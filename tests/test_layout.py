from datetime import datetime
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from tests.builders import make_star_schema, make_trip, collect_sorted
from tests.compare import assert_same_rows
from tests.plan_metrics import count_scanned_rows
from tripmart.models import layout
from tripmart.models.fact import write_fact
from tripmart.models.layout import compare_layouts, scan_pickups
from tripmart.models.queries import write_both_layouts, pickup_range_scan
from tripmart.periods import Period
from tripmart.reports.queries import peak_hours
from tripmart.storage.warehouse import Warehouse

MARCH = Period.of_month(2019, 3)


@pytest.fixture(scope="module")
def layouts(spark, data_dir, tmp_path_factory):
    """Return the layout report and the multi-file unclustered and clustered tables it compares."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("layouts")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = write_both_layouts(spark, data_dir, warehouse)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return compare_layouts(tables, {"2019-03": MARCH}).collect(), *tables.values()


def get_file_ranges(df):
    by_file = df.groupBy("_metadata.file_path")
    ranges_df = by_file.agg(
        F.min("pickup_datetime").alias("a"), F.max("pickup_datetime").alias("b")
    )
    return collect_sorted(ranges_df, "a", "b")


def test_clustered_files_overlap_by_at_most_one_day(layouts):
    date_ranges = sorted(
        (min_ts.date(), max_ts.date()) for min_ts, max_ts in get_file_ranges(layouts[2])
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def test_month_scan_reads_only_requested_month(layouts):
    _, unclustered_df, clustered_df = layouts
    march_df = unclustered_df.filter(MARCH.contains())
    assert_same_rows(scan_pickups(clustered_df, MARCH), march_df)
    assert count_scanned_rows(scan_pickups(clustered_df, MARCH)) == march_df.count()
    assert count_scanned_rows(march_df) == unclustered_df.count()


def test_scans_and_reports_reuse_existing_warehouse_table(spark, warehouse):
    make_star_schema(spark, make_trip(), make_trip("2020-04-01 00:00:00")).store(
        warehouse
    )
    assert (
        pickup_range_scan(spark, "no inputs needed", warehouse.root, MARCH).count() == 1
    )
    peak_hours_df = peak_hours(spark, "no inputs needed", warehouse.root)
    assert count_scanned_rows(peak_hours_df) == 1 and collect_sorted(peak_hours_df) == [
        (10, 1)
    ]


def test_day_scan_skips_most_rows_in_month(spark, warehouse):
    trips_df = make_star_schema(
        spark, make_trip("2019-03-01 00:00:00")
    ).fact.selectExpr(
        "* EXCEPT (pickup_datetime)",
        "explode(sequence(pickup_datetime, TIMESTAMP_NTZ '2019-03-31', INTERVAL 30 SECONDS))"
        " AS pickup_datetime",
    )
    clustered_df = write_fact(warehouse, trips_df)
    day_df = scan_pickups(
        clustered_df, Period(datetime(2019, 3, 3), datetime(2019, 3, 4))
    )
    assert day_df.count() == 2880
    assert count_scanned_rows(day_df) < clustered_df.count() / 3


def test_zone_scan_skips_most_rows_in_high_volume_day(spark, warehouse):
    trips_df = make_star_schema(spark, make_trip()).fact.withColumn(
        "n", explode(expr("sequence(1, 100000)"))
    )
    clustered_df = write_fact(
        warehouse, trips_df.withColumn("pu_zone_sk", expr("string(n % 50)"))
    )
    assert scan_pickups(clustered_df, MARCH, ["7"]).count() == 2000
    assert (
        count_scanned_rows(scan_pickups(clustered_df, MARCH, ["7"]))
        < clustered_df.count() / 2
    )


@pytest.mark.parametrize("pushed_keys", [1000, 1])
def test_zone_key_pushdown_and_join_select_same_trips(
    layouts, monkeypatch, pushed_keys
):
    monkeypatch.setattr(layout, "MAX_PUSHED_KEYS", pushed_keys)
    _, unclustered_df, clustered_df = layouts
    march_df = unclustered_df.filter(MARCH.contains())
    duplicate_keys_df = march_df.filter(
        "pu_zone_sk < '8' OR pu_zone_sk IS NULL"
    ).select("pu_zone_sk")
    assert_same_rows(
        scan_pickups(clustered_df, MARCH, duplicate_keys_df),
        march_df.filter("pu_zone_sk < '8'"),
    )
    assert scan_pickups(clustered_df, MARCH, []).count() == 0


def test_layout_report_matches_brute_force_file_comparison(layouts):
    report, unclustered_df, clustered_df = layouts
    metrics = {row.layout: row for row in report if row.pickup_range == "2019-03"}
    for name, df in {"unclustered": unclustered_df, "clustered": clustered_df}.items():
        ranges = get_file_ranges(df)
        overlaps = sum(
            a[0] <= b[1] and b[0] <= a[1] for a, b in combinations(ranges, 2)
        )
        files_touched = sum(
            min_ts < MARCH.end and max_ts >= MARCH.start for min_ts, max_ts in ranges
        )
        assert (metrics[name].files, metrics[name].files_touched) == (
            len(ranges),
            files_touched,
        )
        assert metrics[name].mean_overlap_depth == pytest.approx(
            1 + 2 * overlaps / len(ranges)
        )
    assert metrics["clustered"].bytes_touched < metrics["unclustered"].bytes_touched / 5
