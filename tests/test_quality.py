import pytest

from tests.builders import bronze, table, make_trip, collect_sorted, zones
from tripmart.models.staging import stage
from tripmart.quality.quarantine import (
    ACCEPTED_TRIPS,
    QUARANTINED_TRIPS,
    quarantine_trips,
)
from tripmart.schemas import YELLOW


@pytest.fixture
def models(spark):
    return {
        "child": table(spark, "x int", *zip([1, 1, 1, 2, 7, 7, 9, 9, None, None])),
        "parent": table(spark, "x int", (1,), (1,), (2,), (None,)),
        "empty": table(spark, "x int"),
    }


def test_staged_rows_are_accepted_or_quarantined_with_all_failure_reasons(
    spark, warehouse
):
    valid_trip = make_trip(pulocationid=None, trip_distance=None, total_amount=-50.0)
    invalid_trip = make_trip(
        None, trip_distance=-1.0, total_amount=-51.0, tip_amount=-1.0, dolocationid=9
    )
    for trips in (
        [make_trip()] * 5,
        [valid_trip, valid_trip, invalid_trip, make_trip(pulocationid=9)],
    ):
        quarantine_trips(warehouse, stage(bronze(spark, *trips), YELLOW), zones(spark))
    assert warehouse.read(ACCEPTED_TRIPS).count() == 2
    reasons = collect_sorted(warehouse.read(QUARANTINED_TRIPS), "reasons")
    assert reasons == [("pickup,dropoff,distance,total,tip,zone",), ("zone",)]
