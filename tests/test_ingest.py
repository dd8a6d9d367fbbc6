from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import bronze, table, make_trip, collect_sorted, write_monthly_file
from tests.plan_metrics import count_scanned_rows
from tripmart.ingest.bronze import (
    BronzeLoader,
    get_available_files,
    bronze_table,
    read_bronze,
)
from tripmart.ingest.code_maps import load_code_maps
from tripmart.ingest.grid import BACKFILL, FileMonth, MonthGrid
from tripmart.ingest.manifest import build_manifest, list_landed_files
from tripmart.schemas import GREEN, SERVICES, YELLOW
from tripmart.sources.errors import reading
from tripmart.sources.inputs import PROBE_COLUMNS
from tripmart.sources.landing import LandingFolder
from tripmart.sources.literals import literal_table

MONTH_GRID = MonthGrid.of(["yellow"], [2019], range(1, 7))
URLS = {month: f"https://trips.example/{month.file_name}" for month in MONTH_GRID}


def probes(spark, *responses):
    """Build a probe log from (month, status, content length, error) tuples, in logging order."""
    rows = [
        (probe_id, " Yellow ", 2019, month, "T", *rest)
        for probe_id, (month, *rest) in enumerate(responses)
    ]
    return literal_table(spark, PROBE_COLUMNS, rows)


def load(warehouse, landing_dir, day=1, **options):
    landing = LandingFolder(warehouse.spark, str(landing_dir))
    return BronzeLoader(warehouse, landing, datetime(2025, 10, day)).load(
        URLS, [YELLOW], **options
    )


def test_month_grid_prefers_year_month_pairs_and_normalizes_services(spark):
    assert BACKFILL.table(spark).distinct().count() == BACKFILL.size == 264
    assert MonthGrid.of(["shuttle"]).services == SERVICES
    assert list(MonthGrid.of([" GREEN"], pairs=[(2020, 2), (2020, 2)])) == [
        FileMonth(GREEN, 2020, 2)
    ]
    with pytest.raises(ValueError):
        MonthGrid.of(months=[13])


def test_strict_manifest_rejects_empty_files_and_reports_403_as_forbidden(spark):
    responses = [
        (1, 500, None, None),
        (1, 200, "n/a", None),
        (2, 200, "0", None),
        (3, 403, None, None),
    ]
    probes_df = probes(spark, *responses, (4, 429, None, None), (5, None, None, None))

    def collect_statuses(strict):
        return [
            row[1:]
            for row in collect_sorted(
                build_manifest(probes_df, MONTH_GRID, strict),
                "month",
                "has_parquet",
                "notes",
            )
        ]

    common_statuses = [
        (False, "unexpected_status_429"),
        (False, "error:"),
        (False, "missing"),
    ]
    assert collect_statuses(False) == [
        (True, None),
        (True, None),
        (False, "missing"),
        *common_statuses,
    ]
    assert collect_statuses(True) == [
        (True, None),
        (False, "unexpected_status_200"),
        (False, "forbidden"),
        *common_statuses,
    ]


def test_get_available_files_filters_by_year(spark):
    manifest_df = build_manifest(
        probes(spark, (2, 200, "9", None), (3, 404, None, None)), MONTH_GRID
    )
    assert list(get_available_files(manifest_df, [2019])) == [
        FileMonth(YELLOW, 2019, 2)
    ]
    assert get_available_files(manifest_df, [2020]) == {}


def test_list_landed_files_ignores_empty_and_temporary_files(spark, tmp_path):
    file_size = write_monthly_file(tmp_path, "2019-01", make_trip()).stat().st_size
    (tmp_path / "yellow_tripdata_2019-02.parquet").touch()
    (tmp_path / "yellow_tripdata_2019-03.parquet.tmp").write_text("broken off")
    listing_df = list_landed_files(LandingFolder(spark, str(tmp_path)), MONTH_GRID)
    expected = [(1, 200, file_size), *((month, 404, None) for month in range(2, 7))]
    assert (
        collect_sorted(listing_df, "month", "http_status", "content_length") == expected
    )


def test_scan_handles_schema_drift_and_part_file_directories(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path))
    empty_df = landing.scan(YELLOW)
    columns_by_file = {
        "yellow_tripdata_2018-01.parquet": {
            "PASSENGER_COUNT": [1.0, float("nan")],
            "Note": ["a", "b"],
        },
        "yellow_tripdata_2025-01.parquet/part-0.parquet": {
            "Airport_fee": [1],
            "passenger_count": [2],
        },
    }
    for name, columns in columns_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    assert (empty_df.dtypes, empty_df.count()) == (landing.scan(YELLOW).dtypes, 0)
    assert collect_sorted(
        landing.scan(YELLOW), "file_name", "passenger_count", "airport_fee"
    ) == [
        ("yellow_tripdata_2018-01.parquet", 1, None),
        ("yellow_tripdata_2018-01.parquet", None, None),
        ("yellow_tripdata_2025-01.parquet", 2, 1.0),
    ]


def test_resume_reloads_modified_file(warehouse, tmp_path):
    write_monthly_file(tmp_path, "2019-03", make_trip())
    load(warehouse, tmp_path)
    write_monthly_file(tmp_path, "2019-03", make_trip(), make_trip(), make_trip())
    assert [result.rows for result in load(warehouse, tmp_path, resume=True)] == [3]


def test_resume_skips_months_completed_before_interruption(spark, warehouse, tmp_path):
    for month in ("2019-01", "2019-02", "2019-03"):
        write_monthly_file(tmp_path, month, make_trip())
    landing = LandingFolder(spark, str(tmp_path))
    scan_fns = iter([landing.scan, Mock(side_effect=InterruptedError)])
    landing.scan = lambda *args: next(scan_fns)(*args)
    with pytest.raises(InterruptedError):
        BronzeLoader(warehouse, landing, datetime(2025, 10, 1), 2).load(URLS, [YELLOW])
    outcomes = [result.outcome for result in load(warehouse, tmp_path, resume=True)]
    assert outcomes == ["skipped", "skipped", "loaded"]


def test_read_timeout_is_not_treated_as_corrupt_file(spark):
    timeout_error = spark._jvm.java.net.SocketTimeoutException("made up for the test")
    spark_error = spark._jvm.org.apache.spark.SparkException(
        "[FAILED_READ_FILE.NO_HINT]", timeout_error
    )
    with pytest.raises(Py4JJavaError), reading("a sound file"):
        raise Py4JJavaError("the read failed", spark_error)


def test_filter_on_out_of_month_pickups_skips_most_rows(spark, warehouse, tmp_path):
    trips = ([make_trip()] * 9999 + [make_trip("2019-02-28 23:00:00")]) * 8
    write_monthly_file(tmp_path, "2019-03", *trips)
    load(warehouse, tmp_path)
    february_df = warehouse.read(bronze_table(YELLOW)).filter("pickup_month = 201902")
    assert february_df.count() == 8
    assert count_scanned_rows(february_df) < len(trips) / 3


def test_load_without_files_creates_empty_table(warehouse, tmp_path):
    assert load(warehouse, tmp_path / "nothing landed") == []
    assert read_bronze(warehouse, [YELLOW])[YELLOW].count() == 0


def test_load_code_maps_skips_missing_file(warehouse, tmp_path):
    (tmp_path / "rate_map.csv").write_text(
        "code,text\n7, Night ,surplus\n7.5,Half\n8\n\n  \n"
    )
    expected = [(7, " Night "), (8, None), (None, "Half"), (None, None)]
    assert collect_sorted(load_code_maps(warehouse, str(tmp_path))) == [
        ("rate", *row) for row in expected
    ]
