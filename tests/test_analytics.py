import statistics

import pytest
from tests.builders import (
    ZONES_WITH_INVALID_IDS,
    bronze,
    make_star_schema,
    make_trip,
    collect_sorted,
)
from tests.compare import compute_expected
from tripmart.analytics import network, queries


def query_records(data_dir, sql, *columns):
    result = compute_expected(data_dir, sql)
    return list(
        zip(
            *(result[name].to_pylist() for name in columns or result.column_names),
            strict=True
        )
    )


def test_travel_times_use_shortest_path_and_exclude_infrequent_routes(spark):
    durations_by_route = {
        (1, 2): [4, 5, 6, 7],
        (2, 3): [3, 3, 9],
        (1, 3): [20] * 3,
        (3, 1): [1, 1, 240],
    }
    trips = [
        make_trip(
            minutes=minutes,
            vendorid=vendor_id,
            pulocationid=origin,
            dolocationid=destination,
        )
        for (origin, destination), durations in {
            **durations_by_route,
            (3, 9): [1] * 3,
        }.items()
        for vendor_id, minutes in enumerate(durations)
    ]
    assert collect_sorted(
        network.compute_travel_times(
            make_star_schema(spark, *trips, zone_rows=ZONES_WITH_INVALID_IDS)
        )
    ) == [
        (1, 2, 5.5, 1, 5.5),
        (1, 3, 8.5, 2, 20),
        (2, 3, 3, 1, 3),
    ]
