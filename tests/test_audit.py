from datetime import datetime

import pytest

from tests.builders import bronze, collect_sorted
from tripmart.audit.coverage import update_coverage_matrix
from tripmart.ingest.grid import MonthGrid
from tripmart.sources.inputs import PROBE_COLUMNS, Inputs
from tripmart.sources.literals import literal_table

MONDAY = datetime(2025, 10, 6)
TUESDAY = datetime(2025, 10, 7)


def months(*month_numbers):
    return MonthGrid.of(["yellow"], [2019], month_numbers)


def probes(spark, **status_by_month):
    rows = [
        (
            probe_id,
            "yellow",
            2019,
            datetime.strptime(month_name, "%B").month,
            "T",
            status,
            None,
            "Timeout",
        )
        for probe_id, (month_name, status) in enumerate(status_by_month.items())
    ]
    return literal_table(spark, PROBE_COLUMNS, rows)


def test_coverage_matrix_keeps_last_known_status_when_request_fails(spark, tmp_path):
    path = tmp_path / "matrix.csv"
    path.write_text("this is no matrix\n")
    update_coverage_matrix(
        str(path), probes(spark, february=200, january=200), months(1, 2, 3)
    )
    matrix_df = update_coverage_matrix(
        str(path), probes(spark, january=None), months(1)
    )
    assert collect_sorted(matrix_df, "month", "has_parquet", "http_status") == [
        (1, False, 200),
        (2, True, 200),
    ]
    assert [line.split(",")[2] for line in path.read_text().splitlines()] == [
        "month",
        "1",
        "2",
    ]


@pytest.mark.parametrize("name", ["absent", "unreadable"])
def test_missing_or_unreadable_table_is_read_as_empty(spark, tmp_path, name):
    (tmp_path / "unreadable.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    assert (
        collect_sorted(
            Inputs(spark, str(tmp_path)).table_or_empty(name, {"year": "int"})
        )
        == []
    )
