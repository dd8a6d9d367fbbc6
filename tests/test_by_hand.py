"""Test queries on small inputs against manually calculated results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import ZONES, make_trip, collect_sorted
from tripmart.audit import queries as audit
from tripmart.ingest import queries as ingest
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.schemas import GREEN, YELLOW, ZONE_COLUMNS, to_ddl
from tripmart.sources.inputs import CSV_LINE_COLUMNS, PROBE_COLUMNS

TABLES = {
    "yellow_trips": YELLOW.bronze_columns,
    "yellow_catchup": YELLOW.bronze_columns,
    "green_trips": GREEN.bronze_columns,
    "yellow_landing": {"file_name": "string", "passenger_count": "double"},
    "green_landing": {"file_name": "string", GREEN.pickup: "string"},
    "taxi_zones": ZONE_COLUMNS,
    "csv_lines": CSV_LINE_COLUMNS,
    "file_probes": PROBE_COLUMNS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given yellow trips and tables plus default zones; other tables are empty."""

    def run_query(query, *trips, options=(), **extra_tables):
        rows_by_table = {"yellow_trips": trips, "taxi_zones": ZONES, **extra_tables}
        for name, columns in TABLES.items():
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
                for row in rows_by_table.get(name, ())
            ]
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path), *options)

    return run_query


def make_csv_rows(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def test_conformance_losses(run):
    yellow_rows = [("y", value) for value in (1.0, 1.5, float("nan"), None)]
    green_rows = [
        ("g", "2019-03-05T10:00:00.5"),
        ("g", "yesterday"),
        ("h", "2019-03-05 10:00:00"),
    ]
    assert collect_sorted(
        run(
            ingest.conformance_losses,
            yellow_landing=yellow_rows,
            green_landing=green_rows,
        )
    ) == [
        ("green", "g", 2, GREEN.pickup, 2, 1),
        ("yellow", "y", 4, "passenger_count", 3, 2),
    ]


def test_dedup_lookup(run):
    lines = make_csv_rows(
        "payment_map.csv", "code,text", "1,Plastic", "7,Voucher", "7,App", "x,None"
    )
    codes_df = run(
        ingest.dedup_lookup,
        make_trip(),
        make_trip(),
        make_trip(payment_type=7),
        csv_lines=lines,
    )
    assert codes_df.count() == 17
    assert collect_sorted(codes_df.where("trips > 0")) == [
        ("payment", 1, "Credit Card", "base", 2),
        ("payment", 7, "App", "extra", 1),
        ("rate", 1, "Standard rate", "base", 3),
    ]


def test_completeness_detects_partial_month(run):
    first_half_trips = [
        make_trip(f"2019-04-{day:02} 10:00:00") for day in range(1, 15)
    ] * 10
    trips = [
        *first_half_trips,
        make_trip("2019-04-15 00:05:00"),
        make_trip("2019-03-20 10:00:00", month=4),
    ]
    expected = [("yellow", 2019, 4, 141, 30, 15, 1)]
    assert collect_sorted(run(audit.month_completeness, *trips)) == expected
    assert (
        collect_sorted(
            run(audit.catchup_completeness, make_trip(), yellow_catchup=trips)
        )
        == expected
    )


def test_copy_conflicts_match_fact_table_deduplication(run):
    unknown_zone_trips = make_trip(pulocationid=998), make_trip(
        pulocationid=999, tip_amount=9.0
    )
    invalid_pickup_trips = make_trip("1970-01-01 10:00:00"), make_trip(
        "1970-01-01 10:00:00", tip_amount=9.0
    )
    passenger_count_trips = (
        make_trip(),
        make_trip(passenger_count=2),
        make_trip(vendorid=2),
    )
    conflicts_df = run(
        quality.copy_conflicts,
        *unknown_zone_trips,
        *invalid_pickup_trips,
        *passenger_count_trips,
    )
    assert collect_sorted(conflicts_df) == [("yellow", 2019, 2, 1, 1, 8.0)]


def test_layer_reconciliation(run):
    trips = (
        make_trip(),
        make_trip(),
        make_trip(vendorid=2),
        make_trip(None),
        make_trip(month=None),
    )
    assert collect_sorted(run(audit.layer_reconciliation, *trips)) == [
        ("yellow", 2019, 3, 4, 0, 1, 1, 2),
        ("yellow", 2019, None, 1, 1, 0, 0, 0),
    ]


def test_load_run_lineage(run):
    latest_run_trip = make_trip(
        run_id="run-0", ingest_ts="2025-09-02 00:00:00", source_url="a"
    )
    lineage_df = run(
        audit.load_run_lineage,
        make_trip(),
        make_trip(ingest_ts="2025-09-03 00:00:5Z"),
        latest_run_trip,
    )
    columns = (
        "run_id row_count bad_ingest_rows source_urls runs_in_month is_latest".split()
    )
    assert collect_sorted(lineage_df, *columns) == [
        ("run-0", 1, 0, 1, 2, True),
        ("run-1", 2, 1, 0, 2, False),
    ]


def test_late_trips_by_file(run):
    trips = (
        make_trip(),
        make_trip(),
        make_trip("2018-12-31 23:59:59", year=2019, month=3),
        make_trip(None),
    )
    actual = collect_sorted(
        run(audit.late_trips_by_file, *trips), "months_late", "trips", "file_share"
    )
    assert actual == [(0, 2, 0.5), (3, 1, 0.25), (None, 1, 0.25)]


def test_check_unique(run):
    duplicate_trips = (
        make_trip(),
        make_trip(tip_amount=5.0, run_id=None),
        make_trip(month=4, run_id="RUN-1"),
    )
    duplicates_df = run(
        quality.check_unique,
        *duplicate_trips,
        make_trip(None),
        make_trip(None),
        make_trip(vendorid=2),
    )
    assert collect_sorted(duplicates_df, "n", "runs", "files") == [(2, 1, 1), (3, 2, 2)]


def test_discard_rate_and_quality_by_month(run):
    invalid_trips = make_trip(trip_distance=-1.0, total_amount=-51.0), make_trip(
        trip_distance=-0.1
    )
    trips = (
        *invalid_trips,
        make_trip(trip_distance=None),
        make_trip(total_amount=-50.0),
        make_trip(),
    )
    assert collect_sorted(run(quality.discard_rate, *trips)) == [
        (2019, 3, "yellow", 5, 2, 40.0)
    ]
    assert collect_sorted(
        run(quality.quality_by_month, *trips), "column_name", "failures", "status"
    ) == [
        ("dropoff_datetime", 0, "pass"),
        ("passenger_count", 0, "pass"),
        ("total_amount_clean", 1, "warn"),
        ("trip_distance_clean", 3, "error"),
    ]


def test_column_profile(run):
    trips = [make_trip(tip_amount=tip) for tip in (-1.0, 4.0, 4.0, None, float("inf"))]
    tip_profile_df = run(quality.column_profile, *trips).where(
        "column_name = 'tip_amount'"
    )
    assert collect_sorted(tip_profile_df) == [
        ("yellow", 2019, "tip_amount", 5, 2, 2, -1.0, 4.0)
    ]


def test_fare_total_check_detects_one_cent_mismatch_in_large_total(run):
    typical_trips = (
        make_trip(fare_amount=9.0),
        make_trip(fare_amount=8.5),
        make_trip(fare_amount=9.005),
    )
    large_total_trip = make_trip(
        vendorid=2, total_amount=1e15, fare_amount=1e15, tip_amount=0.01
    )
    result_df = run(
        quality.fare_total_check,
        *typical_trips,
        large_total_trip,
        make_trip(vendorid=3, extra=1e300),
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        (1, 2019, 3, 1, 1, 49),
        (2, 2019, 1, 0, 1, -1),
        (3, 2019, 1, 0, 0, None),
    ]


def test_tips_by_borough_sums_large_amounts_exactly_across_zones(run):
    tips = [(5, 1, 1e15), (6, 1, 0.03), (7, 2, -1e15)]
    trips = [
        make_trip(minutes=duration, pulocationid=zone, tip_amount=tip)
        for duration, zone, tip in tips
    ]
    report_df = run(reports.tips_by_borough, *trips)
    assert collect_sorted(report_df) == [("North", 2019, 3, 30, 0.03, 29.97, 0.1)]


def test_refund_matching(run):
    totals = (10.0, -10.0, -10.0, -4.0, 7.0)
    refunds_df = run(
        quality.refund_matching, *(make_trip(total_amount=total) for total in totals)
    )
    expected = [(4.0, 1, 0, 1), (10.0, 2, 1, 1)]
    assert (
        collect_sorted(refunds_df, "amount", "refunds", "charges", "unmatched")
        == expected
    )


def test_demand_year_over_year(run):
    trips = (
        make_trip(),
        make_trip(minutes=5),
        make_trip("2020-03-09 10:00:00"),
        make_trip("2020-04-09 10:00:00"),
    )
    assert collect_sorted(
        run(reports.demand_year_over_year, *trips, make_trip(pulocationid=99))
    ) == [
        (1, date(2019, 3, 1), 2, 0, None),
        (1, date(2020, 3, 1), 1, 2, -50.0),
        (1, date(2020, 4, 1), 1, 0, None),
    ]


def test_daily_demand_trend(run):
    trips = [make_trip("2019-01-01 10:00:00", minutes) for minutes in range(7)]
    daily_rows = collect_sorted(
        run(reports.daily_demand_trend, *trips, make_trip("2019-01-09 10:00:00"))
    )
    assert len(daily_rows) == 365 and daily_rows[0] == (1, date(2019, 1, 1), 7, None, 7)
    assert [row[2:] for row in daily_rows[5:9]] == [
        (0, None, 7),
        (0, 1.0, 7),
        (0, 0.0, 7),
        (1, 1 / 7, 8),
    ]


def test_payment_mix(run):
    card_trips = [make_trip(minutes=minutes) for minutes in (1, 2, 3)]
    payment_mix_df = run(
        reports.payment_mix, *card_trips, make_trip(payment_type=77, tip_amount=None)
    )
    assert [row[2:] for row in collect_sorted(payment_mix_df)] == [
        ("Credit Card", "Standard rate", 3, 0.75, 30.0, 3.0),
        (None, "Standard rate", 1, 0.25, 10.0, 0.0),
    ]


def test_revenue_rollup(run):
    trips = (
        make_trip(),
        make_trip(pulocationid=2),
        make_trip(pulocationid=99, month=4, total_amount=0.5),
    )
    assert collect_sorted(run(reports.revenue_rollup, *trips)) == [
        (0, None, None, None, None, 3, 20.5, 2),
        (1, "yellow", None, None, None, 3, 20.5, 2),
        (2, "yellow", 2019, None, None, 3, 20.5, 2),
        (3, "yellow", 2019, 3, None, 2, 20.0, 2),
        (3, "yellow", 2019, 4, None, 1, 0.5, 0),
        (4, "yellow", 2019, 3, "North", 2, 20.0, 2),
        (4, "yellow", 2019, 4, None, 1, 0.5, 0),
    ]


def test_top_routes_and_borough_flows(run):
    southbound_trips = make_trip(dolocationid=3, minutes=20), make_trip(
        dolocationid=3, minutes=300
    )
    trips = (
        *southbound_trips,
        make_trip(),
        make_trip(pulocationid=2),
        make_trip(dolocationid=99),
    )
    routes = [row[3:] for row in collect_sorted(run(reports.top_routes, *trips))]
    assert routes == [(1, 1, 3, 2, 20.0), (2, 1, 2, 1, 10.0), (3, 2, 2, 1, 10.0)]
    assert collect_sorted(run(reports.borough_flow_matrix, *trips)) == [
        (2019, "North", "North", 2, 20.0, 10.0, 0.4),
        (2019, "North", "South", 2, 20.0, 20.0, 0.4),
        (2019, "North", None, 1, 10.0, 10.0, 0.2),
    ]


def test_route_duration_outliers(run):
    # Q1 = 10 and Q3 = 14, so durations outside [4, 20] minutes are outliers.
    durations = [3, 4, 10, 10, 10, 12, 12, 12, 14, 14, 14, 20, 21, 300]
    trips = [
        make_trip(minutes=duration, vendorid=vendor_id)
        for vendor_id, duration in enumerate(durations)
    ]
    outliers_df = run(
        reports.route_duration_outliers, *trips, make_trip(minutes=200, dolocationid=3)
    )
    assert collect_sorted(outliers_df, "trip_minutes", "q1", "q3") == [
        (3, 10.0, 14.0),
        (21, 10.0, 14.0),
    ]
