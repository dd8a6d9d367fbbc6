"""Test that trip write jobs compute row counts once and reuse them to avoid extra scans."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import builders
from tests.builders import make_trip, collect_sorted
from tests.compare import assert_same_rows
from tests.plan_metrics import with_read_counter, record_writes
from tests.test_volumes import TRIPS, count_shuffled_rows, count_written_rows
from tripmart.models.fact import FactSources, collect_trip_stats, drop_helper_columns
from tripmart.operators.spread import repartition_by_counts
from tripmart.streaming.upserts import STREAMED_FACT, upsert_trips

# Synthetic data: duplicates, nulls, signed zeros, and unknown IDs that resolve to the same key.
EDGE_CASE_TRIPS = [
    *[make_trip(vendorid=None, ingest_ts=None, run_id=None)] * 2,
    *(
        make_trip(trip_distance=miles)
        for miles in (0.0, -0.0, -1.0, None, float("nan"))
    ),
    *(
        make_trip(pulocationid=unknown_id, payment_type=unknown_id)
        for unknown_id in (None, 77, 78)
    ),
    make_trip(None),
    make_trip(year=None),
]


def test_upsert_reads_batch_twice_and_shuffles_once(spark, warehouse, monkeypatch):
    expected = builders.make_star_schema(spark, *TRIPS)
    read_counter = spark.sparkContext.accumulator(0)
    warehouse.ensure(STREAMED_FACT)
    first_batch_df = with_read_counter(
        builders.cleaned(spark, *TRIPS[:3]), read_counter
    )
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 2)
    upsert_trips(warehouse, first_batch_df, expected.dim_zone, 0)
    assert read_counter.value == 2 * 3

    writes = record_writes(monkeypatch, "total_amount")
    upsert_trips(warehouse, builders.cleaned(spark, *TRIPS[5:]), expected.dim_zone, 1)
    assert count_written_rows(writes) == [5]
    upsert_trips(warehouse, builders.cleaned(spark, *TRIPS[3:5]), expected.dim_zone, 2)
    assert count_shuffled_rows(writes, "total_amount") == 5 + 2
    assert_same_rows(drop_helper_columns(warehouse.read(STREAMED_FACT)), expected.fact)


def test_upsert_handles_empty_edge_case_and_duplicate_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 4)
    updated_trips = [{**row, "tip_amount": 3.0} for row in EDGE_CASE_TRIPS]
    batches = [
        [],
        [make_trip(None)],
        EDGE_CASE_TRIPS,
        [*updated_trips, *TRIPS],
        updated_trips,
    ]
    expected = builders.make_star_schema(
        spark,
        *EDGE_CASE_TRIPS,
        *updated_trips,
        *TRIPS,
        zone_rows=builders.ZONES_WITH_INVALID_IDS,
    )
    warehouse.ensure(STREAMED_FACT)
    for batch_id, batch in enumerate(batches):
        upsert_trips(
            warehouse, builders.cleaned(spark, *batch), expected.dim_zone, batch_id
        )
    assert_same_rows(drop_helper_columns(warehouse.read(STREAMED_FACT)), expected.fact)


@pytest.mark.parametrize("is_counted", [True, False])
def test_repartition_by_counts_balances_partitions_and_colocates_equal_keys(
    spark, is_counted
):
    df = spark.range(20_000).selectExpr(
        "id DIV 2 AS key", "if(key < 5000, 7, key % 50) AS day"
    )
    counts = dict(collect_sorted(df.groupBy("day").count())) if is_counted else {}
    repartitioned_df = repartition_by_counts(df, 10, col("day"), counts, ["key"])
    assignments = collect_sorted(
        repartitioned_df.select(spark_partition_id(), "day", "key")
    )
    assert len(assignments) == 20_000 and len(set(assignments)) == 10_000
    assert all(
        1700 < sum(row[0] == partition_id for row in assignments) < 2300
        for partition_id in range(10)
    )
    assert all(a[1] <= b[1] for a, b in pairwise(assignments)) == is_counted


def test_trip_stats_detect_skew_from_trips_differing_only_in_unknown_ids(
    spark, monkeypatch
):
    monkeypatch.setattr("tripmart.models.fact.ROWS_PER_TASK", 100)
    trips = [*TRIPS, *(make_trip(pulocationid=1000 + offset) for offset in range(300))]
    expected = builders.make_star_schema(spark, *trips)
    cleaned_df = builders.cleaned(spark, *trips)
    stats = collect_trip_stats(cleaned_df)
    assert (stats.copies, list(stats.crowded)) == (
        {201903051: 305, 201903061: 5},
        [201903051],
    )
    fact_df = FactSources(cleaned_df, expected.dim_zone, census=stats).clustered([])
    assert_same_rows(drop_helper_columns(fact_df), expected.fact)
