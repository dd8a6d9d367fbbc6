"""Add awkward rows to a sample of the input tables. All of them are made up for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import INPUT_TABLES

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.01,
    -50.0,
    -50.01,
    1.005,
    0.125,
    98765432.1,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2008, 12, 31, 23, 59, 59),
    datetime(2009, 1, 1),
    datetime(2019, 1, 1),
    datetime(2019, 3, 10, 1, 59, 30),
    datetime(2019, 3, 10, 2, 30, 10, 999999),
    datetime(2019, 6, 30, 23, 50),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 12, 31),
    datetime(2019, 12, 31, 0, 0, 0, 1),
    datetime(2025, 12, 31),
    datetime(2025, 12, 31, 0, 0, 1),
]
EDGE_CASE_DURATIONS = [
    timedelta(minutes=minutes) for minutes in (-3, 0, 1, 10, 61.5, 239, 240)
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "2019-03-10 02:30:00",
    "2019-03-10T02:30:00.9999999",
    "2019-02-29 10:00:00",
]
EDGE_CASE_COUNTS = [None, NAN, INFINITY, 1.5, 3e9, -1.0]
EDGE_CASE_NOTES = [
    "",
    " ",
    ' a, "b" ',
    "line\nbreak",
    "dos\r\nbreak",
    "lone\rreturn",
    "back\\",
    "#1",
    "ñ✓𝄞",
]

TRIP_EDGE_CASES = {
    "vendorid": [None, 7],
    "trip_distance": EDGE_CASE_AMOUNTS,
    "fare_amount": EDGE_CASE_AMOUNTS,
    "tip_amount": EDGE_CASE_AMOUNTS,
    "total_amount": EDGE_CASE_AMOUNTS,
    "pulocationid": [None, 52, 66, 240, 998, 2**40],
    "dolocationid": [None, 52, 66, -1],
    "store_and_fwd_flag": [None, "", " y"],
}
BRONZE_EDGE_CASES = {
    **TRIP_EDGE_CASES,
    "passenger_count": [None, 0, 9],
    "payment_type": [None, -1, 8, 9],
    "ratecodeid": [None, -1, 0, 42],
    "year": [None, 0, 2019, 2026, 2**31 - 1],
    "month": [None, 0, 3, 13],
    "service_type": [None, "", "a/b=c"],
    "run_id": [None, "", "Zed", "zed", "é"],
    "ingest_ts": [None, "", "2025-09-01", "2025-03-09 02:30:00", "2026-01-01 00:00:00"],
    "source_url": [None, "", "HTTP://trips.example"],
}


def write_edge_case_inputs(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, appending edge-case rows and one heavily duplicated trip for skew."""
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            _generate_edge_case_rows(name, table, random.Random(name)), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _generate_edge_case_rows(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    service, _, table_type = table_name.partition("_")
    if table_type == "trips":
        rows = table.to_pylist()
        duplicated_trip = next(
            row for row in rows if row["year"] == 2019 and row["month"] == 5
        )
        return _generate_variations(rows, BRONZE_EDGE_CASES, rng) + [
            duplicated_trip
        ] * (len(rows) // 2)
    if table_type == "landing":
        file_names = [
            f"{service}_tripdata_2019-13.parquet",
            f"{service}_tripdata_2019-03.parquet\n",
            f"{service}_tripdata_2019-04.parquet",
            "green_tripdata_2020-01.parquet",
            "../elsewhere.parquet",
            "",
        ]
        edge_cases = {
            **TRIP_EDGE_CASES,
            "passenger_count": EDGE_CASE_COUNTS,
            "dispatch_note": EDGE_CASE_NOTES,
            "file_name": file_names,
        }
        return _generate_variations(table.to_pylist(), edge_cases, rng)
    if table_name == "taxi_zones":
        return [
            {"locationid": 117, "borough": "Ærø"},
            {"locationid": 117},
            {"locationid": 2**40},
            {},
        ]
    return []


def _generate_variations(
    rows: list[dict], edge_cases: dict[str, list], rng: random.Random
) -> list[dict]:
    pickup_col, dropoff_col = (name for name in rows[0] if name.endswith("_datetime"))
    if any(isinstance(row[pickup_col], str) for row in rows):
        time_overrides = [
            {pickup_col: ts, dropoff_col: ts} for ts in EDGE_CASE_TIMESTAMP_STRINGS
        ]
    else:
        time_overrides = [
            {pickup_col: ts, dropoff_col: ts and ts + duration}
            for ts in EDGE_CASE_TIMESTAMPS
            for duration in EDGE_CASE_DURATIONS
        ]
    value_overrides = [
        {name: value} for name, values in edge_cases.items() for value in values * 3
    ]
    return [
        {**rng.choice(rows), **override}
        for override in time_overrides + value_overrides
    ]
