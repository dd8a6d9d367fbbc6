import pytest

from tests.builders import (
    ZONES_WITH_INVALID_IDS,
    bronze,
    cleaned,
    make_star_schema,
    make_trip,
    collect_sorted,
    zones,
)
from tests.compare import assert_same_rows
from tripmart.models.codes import CODE_SETS
from tripmart.models.fact import build_fact
from tripmart.models.queries import silver_trips, staged_trips
from tripmart.models.silver import build_silver
from tripmart.models.staging import stage
from tripmart.schemas import YELLOW


def test_cleaning_drops_implausible_pickups_and_nulls_invalid_measures(spark):
    dropped_trips = [
        make_trip(None),
        make_trip("2008-12-31 23:59:59"),
        make_trip("2025-12-31 00:00:01"),
        make_trip(year=None),
    ]
    boundary_trip = make_trip(
        "2025-12-31 00:00:00", trip_distance=0.0, total_amount=-50.0, tip_amount=0.0
    )
    below_min_trip = make_trip(
        "2009-01-01 00:00:00", trip_distance=-0.01, total_amount=-50.01, tip_amount=-1.0
    )
    cleaned_df = cleaned(spark, *dropped_trips, boundary_trip, below_min_trip)
    measures = collect_sorted(
        cleaned_df, "trip_distance_clean", "total_amount_clean", "tip_amount_clean"
    )
    assert measures == [(0.0, -50.0, 0.0), (None, None, None)]


def test_staging_and_silver_are_registered_as_views(spark, data_dir):
    staged_df = staged_trips(spark, data_dir)
    silver_df = silver_trips(spark, data_dir)
    assert (
        spark.table("stg_yellow").count() + spark.table("stg_green").count()
        == staged_df.count()
    )
    assert spark.table("silver_trips").schema == silver_df.schema


@pytest.mark.parametrize(
    "winner, loser",
    [
        ({"ingest_ts": "2025-09-02 00:00:00"}, {"run_id": "run-2", "month": 4}),
        ({}, {"ingest_ts": "unknown", "run_id": "run-2"}),
        ({"run_id": "run-2"}, {"month": 4}),
        ({"month": 4}, {"tip_amount": 9.0}),
        ({"tip_amount": -1.0}, {"tip_amount": None}),
    ],
)
def test_deduplication_keeps_latest_record(spark, winner, loser):
    duplicates = [
        make_trip(**loser, passenger_count=6),
        make_trip(**winner, passenger_count=0),
    ]
    assert collect_sorted(
        make_star_schema(spark, *duplicates).fact, "passenger_count"
    ) == [(0,)]


def test_trips_differing_only_in_invalid_values_are_deduplicated(spark):
    first = make_trip(
        pulocationid=998, payment_type=9, trip_distance=-1.0, total_amount=0.0
    )
    second = make_trip(
        pulocationid=None, payment_type=None, trip_distance=-2.0, total_amount=-0.0
    )
    fact_df = make_star_schema(
        spark, first, second, zone_rows=ZONES_WITH_INVALID_IDS
    ).fact
    assert collect_sorted(
        fact_df, "pu_zone_sk", "payment_type_sk", "trip_distance"
    ) == [(None, None, None)]


def test_duplicate_zone_id_fans_out_silver_but_not_fact(spark):
    trips = [make_trip(), make_trip(pulocationid=3)]
    silver_df = build_silver(
        stage(bronze(spark, *trips), YELLOW), zones(spark, ZONES_WITH_INVALID_IDS)
    )
    star_schema = make_star_schema(spark, *trips, zone_rows=ZONES_WITH_INVALID_IDS)
    assert collect_sorted(silver_df, "pu_zone") == [("Alder",), ("Aspen",), ("Cedar",)]
    assert_same_rows(build_fact(silver_df, star_schema.dim_zone), star_schema.fact)
    assert_same_rows(star_schema.fact, make_star_schema(spark, *trips, *trips).fact)


@pytest.mark.parametrize("codes", CODE_SETS)
def test_derived_keys_and_labels_match_dimension(spark, codes):
    dim_df = codes.dimension(codes.lookup(spark))
    derived_df = dim_df.select(
        codes.key(), codes.listed_code(), codes.key_description()
    )
    assert collect_sorted(derived_df) == collect_sorted(dim_df)
    assert collect_sorted(
        dim_df.select(codes.column, codes.key_description())
    ) == sorted(codes.labels.items())
