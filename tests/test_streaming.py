import os
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    bronze,
    cleaned,
    make_star_schema,
    list_table_files,
    make_trip,
    collect_sorted,
    zones,
)
from tests.compare import assert_same_rows
from tripmart.ingest.bronze import append_bronze, bronze_table
from tripmart.models.fact import drop_helper_columns
from tripmart.models.staging import RIDE_COLUMNS
from tripmart.schemas import YELLOW
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import queries
from tripmart.streaming.appends import STREAMED_SILVER, append_silver, ingest_bronze
from tripmart.streaming.arrivals import (
    process_all_available,
    read_file_stream,
    run_one_batch,
    with_checkpoint,
)
from tripmart.streaming.replay import ReplaySource, replay
from tripmart.streaming.upserts import (
    HOURLY_DEMAND,
    SEEN_RIDES,
    STREAMED_FACT,
    count_hourly_demand,
    merge_rides,
    upsert_trips,
    upsert_fact,
)

NEWER_DUPLICATE = make_trip(ingest_ts="2025-09-09 00:00:00", tip_amount=2.0)
FIRST_BATCH = [NEWER_DUPLICATE, make_trip("2025-12-30 10:00:00")]
SECOND_BATCH = [
    make_trip(tip_amount=5.0),
    make_trip("2019-03-05 10:30:00"),
    make_trip("2015-01-01 00:00:00"),
]


def run_stream_with_batch_replay(spark, base_dir: Path, build_writers) -> Warehouse:
    """Process two micro-batches with a restart in between, then force a replay of the second."""
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    input_dir = str(base_dir / "inbox")

    def run_streams(schema):
        process_all_available(
            build_writers(
                warehouse, {YELLOW: read_file_stream(spark, input_dir, schema)}
            )
        )

    for batch in (FIRST_BATCH, SECOND_BATCH):
        batch_df = bronze(spark, *batch).withColumn(
            "file_name", lit("yellow_tripdata_2019-03.parquet")
        )
        batch_df.write.parquet(input_dir, mode="append")
        run_streams(dict(batch_df.dtypes))
    # Delete the checkpoint commit files to simulate a crash right after the batch was written.
    commit_files = list(base_dir.glob("warehouse/_progress/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    run_streams(dict(batch_df.dtypes))
    return warehouse


def test_bronze_stream_ingests_exactly_once_and_blocks_batch_appends(spark, tmp_path):
    warehouse = run_stream_with_batch_replay(spark, tmp_path, ingest_bronze)
    bronze_rows = collect_sorted(
        warehouse.read(bronze_table(YELLOW)), "file_month", "ingest_ts"
    )
    assert [month for month, _ in bronze_rows] == [201903] * 5
    age = datetime.now(UTC) - datetime.fromisoformat(f"{bronze_rows[0][1]}Z")
    assert timedelta(0) <= age < timedelta(minutes=30)
    with pytest.raises(ValueError, match="fed by a stream"):
        append_bronze(warehouse, YELLOW, bronze(spark, make_trip()))


def test_silver_stream_appends_each_bronze_row_exactly_once(spark, tmp_path):
    warehouse = run_stream_with_batch_replay(
        spark, tmp_path, partial(append_silver, zones=zones(spark))
    )
    assert (
        collect_sorted(warehouse.read(STREAMED_SILVER), "pu_zone") == [("Alder",)] * 5
    )


def test_upsert_ignores_late_arriving_stale_duplicate(spark, tmp_path):
    expected = make_star_schema(spark, *FIRST_BATCH, *SECOND_BATCH)
    build_writers = partial(upsert_fact, dim_zone=expected.dim_zone)
    warehouse = run_stream_with_batch_replay(spark, tmp_path, build_writers)
    assert_same_rows(drop_helper_columns(warehouse.read(STREAMED_FACT)), expected.fact)


def test_hourly_demand_includes_late_rides_and_counts_duplicates_once(spark, tmp_path):
    warehouse = run_stream_with_batch_replay(spark, tmp_path, count_hourly_demand)
    assert collect_sorted(
        warehouse.read(HOURLY_DEMAND), "hour_start", "yellow_count"
    ) == [
        (datetime(2015, 1, 1), 1),
        (datetime(2019, 3, 5, 10), 2),
        (datetime(2025, 12, 30, 10), 1),
    ]


def test_upsert_rewrites_only_partitions_with_updated_records(spark, warehouse):
    def upsert_and_diff_files(batch_id, *trips):
        before = list_table_files(warehouse, STREAMED_FACT)
        upsert_trips(
            warehouse,
            cleaned(spark, *trips),
            make_star_schema(spark).dim_zone,
            batch_id,
        )
        after = list_table_files(warehouse, STREAMED_FACT)
        return [
            sorted(partition for partition, _ in files)
            for files in (before - after, after - before)
        ]

    warehouse.ensure(STREAMED_FACT)
    upsert_and_diff_files(0, make_trip(), make_trip("2019-03-06 10:00:00"))
    assert upsert_and_diff_files(1, make_trip(), make_trip(tip_amount=0.0)) == [[], []]
    removed, added = upsert_and_diff_files(
        2, NEWER_DUPLICATE, make_trip("2019-03-06 11:00:00")
    )
    assert (removed, added) == ([201903051], [201903051, 201903061])


def test_upsert_splits_oversized_month_into_daily_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.streaming.upserts.THIN_ROWS_IF_REVISED", 11)
    daily_trips = [make_trip(f"2019-03-{day:02} 10:00:00") for day in range(1, 11)]
    batches = [daily_trips, [NEWER_DUPLICATE, make_trip(minutes=3)]]
    expected = make_star_schema(spark, *batches[0], *batches[1])
    warehouse.ensure(STREAMED_FACT)
    for batch_id, batch in enumerate(batches):
        upsert_trips(warehouse, cleaned(spark, *batch), expected.dim_zone, batch_id)
    assert len(list_table_files(warehouse, STREAMED_FACT)) == 10
    assert_same_rows(drop_helper_columns(warehouse.read(STREAMED_FACT)), expected.fact)


def test_redelivered_rides_leave_table_files_unchanged(spark, warehouse):
    tables = (SEEN_RIDES, HOURLY_DEMAND)
    rides_df = cleaned(spark, make_trip(), make_trip(vendorid=None)).select(
        *RIDE_COLUMNS
    )
    file_snapshots = []
    for table in tables:
        warehouse.ensure(table)
    for batch_id in range(2):
        merge_rides(warehouse, rides_df, batch_id)
        file_snapshots.append([list_table_files(warehouse, table) for table in tables])
    assert file_snapshots[0] == file_snapshots[1]


def test_file_stream_preserves_partition_columns(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    bronze(spark, *SECOND_BATCH).write.parquet(input_dir, partitionBy=["year", "month"])
    stream_df = read_file_stream(spark, input_dir, YELLOW.bronze_columns)
    process_all_available(append_silver(warehouse, {YELLOW: stream_df}, zones(spark)))
    assert collect_sorted(warehouse.read(STREAMED_SILVER), "year") == [
        (2015,),
        (2019,),
        (2019,),
    ]


@pytest.mark.parametrize("files, folders", [(1, []), (7, []), (1, ["id"])])
def test_replay_delivers_rows_in_micro_batches_exactly_once(
    spark, warehouse, tmp_path, files, folders
):
    source = ReplaySource(str(tmp_path / "history"), {"id": "bigint"})
    df = spark.range(6, numPartitions=files).withColumn("other", lit(0))
    df.write.parquet(source.path, partitionBy=folders)
    for year_offset, path in enumerate(Path(source.path).glob("*.parquet")):
        os.utime(path, (0, datetime(2020 - year_offset, 1, 1).timestamp()))
    batches = []

    def build_writers(warehouse, streams):
        writer = with_checkpoint(streams[YELLOW].writeStream, warehouse, "numbers")
        return [
            writer.foreachBatch(
                lambda batch_df, _: batches.append(collect_sorted(batch_df))
            )
        ]

    for _ in range(2):
        replay(warehouse, "numbers", {YELLOW: source}, build_writers)
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert sorted(row_id for batch in batches for (row_id,) in batch) == list(range(6))


def test_stream_can_run_one_micro_batch_at_a_time(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    bronze(spark, *SECOND_BATCH).write.option("maxRecordsPerFile", 1).parquet(input_dir)
    stream_df = read_file_stream(
        spark, input_dir, YELLOW.bronze_columns, files_per_batch=2
    )
    writers = append_silver(warehouse, {YELLOW: stream_df}, zones(spark))
    for expected_count in (2, 3):
        run_one_batch(writers)
        assert warehouse.read(STREAMED_SILVER).count() == expected_count
    assert spark.streams.active == []
