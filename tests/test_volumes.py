"""Tests that the trip write jobs minimize shuffles and rewrites and keep task sizes bounded."""

from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, length, lit

from tests import builders
from tests.builders import make_trip, collect_sorted
from tests.compare import assert_same_rows
from tests.plan_metrics import get_executed_operators, record_writes
from tripmart.ingest.bronze import BronzeLoader, import_bronze, read_bronze
from tripmart.ingest.grid import FileMonth
from tripmart.models.fact import (
    FCT_TRIPS,
    FactSources,
    derive_star,
    write_fact,
    drop_helper_columns,
)
from tripmart.models.parts import CLUSTER_ORDER
from tripmart.models.queries import write_both_layouts, clustered_write, fct_trips
from tripmart.operators.dedup import (
    keep_latest,
    keep_latest_sorted,
    get_partition_exprs,
)
from tripmart.operators.spread import rebalance_by
from tripmart.periods import RUN_TIMESTAMP
from tripmart.schemas import YELLOW
from tripmart.session import small_scans
from tripmart.sources.bundles import unpack_parquet
from tripmart.sources.landing import LandingFolder
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.upserts import STREAMED_FACT, upsert_trips

TRIPS = [
    make_trip(f"2019-03-0{day} 1{hour}:00:00") for day in (5, 6) for hour in range(5)
]


def count_shuffled_rows(writes, column: str) -> int:
    """Return the total row count of all shuffles that include ``column``."""
    return sum(
        rows
        for write in writes
        for columns, rows in write.shuffles
        if column in columns
    )


def count_written_rows(writes) -> list[int]:
    return [sum(write.task_rows) for write in writes]


@pytest.mark.parametrize("year, moved", [("id DIV 10", 0), ("id % 20", 200)])
def test_import_shuffles_only_when_months_are_interleaved(
    spark, warehouse, tmp_path, monkeypatch, year, moved
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 100)
    replicated_df = spark.range(0, 200, 1, 2).crossJoin(
        broadcast(builders.bronze(spark, make_trip()))
    )
    source_df = replicated_df.withColumn("year", expr(f"int(2000 + {year})")).drop("id")
    source_df.write.parquet(str(tmp_path / "trips"))
    trips = spark.read.parquet(str(tmp_path / "trips"))
    writes = record_writes(monkeypatch, "total_amount")
    import_bronze(warehouse, {YELLOW: trips})
    assert count_shuffled_rows(writes, "total_amount") == moved
    assert_same_rows(read_bronze(warehouse, [YELLOW])[YELLOW], trips)


def test_rebalance_skips_shuffle_when_tasks_have_many_rows_per_month(spark):
    df = spark.range(0, 800_000, 1, 2).selectExpr("id % 20 AS month")
    assert rebalance_by(df, "month") is df


def test_overlapping_small_scans_restore_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, "1g")
    first = small_scans(session)
    second = small_scans(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(config_key) == str(16 << 20)
    assert session.conf.get(config_key) == "1g"
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_upsert_does_not_shuffle_existing_rows_of_large_day(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.models.parts.LARGE_DAY_ROWS", 2)
    batch = [{**TRIPS[0], "tip_amount": 2.0}, {**TRIPS[1], "ingest_ts": None}]
    batch += [make_trip(minutes=3), make_trip(minutes=4)]
    expected = builders.make_star_schema(spark, *TRIPS, *batch)
    warehouse.ensure(STREAMED_FACT)
    upsert_trips(warehouse, builders.cleaned(spark, *TRIPS), expected.dim_zone, 0)
    writes = record_writes(monkeypatch, "total_amount")
    upsert_trips(warehouse, builders.cleaned(spark, *batch), expected.dim_zone, 1)
    assert count_shuffled_rows(writes, "total_amount") == len(batch)
    assert_same_rows(drop_helper_columns(warehouse.read(STREAMED_FACT)), expected.fact)


def test_chunked_upsert_handles_interruption_and_hash_collisions(
    spark, warehouse, monkeypatch
):
    def clear_partition_and_fail(*_):
        warehouse.clear_partitions(STREAMED_FACT, [201903051])
        raise InterruptedError

    colliding_hash = length("trip_sk").alias("trip_hash")
    monkeypatch.setattr("tripmart.streaming.upserts._trip_hash", lambda: colliding_hash)
    monkeypatch.setattr("tripmart.streaming.upserts.MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("tripmart.operators.joins.MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("tripmart.models.parts.LARGE_DAY_ROWS", 2)
    batch = [
        {**TRIPS[0], "tip_amount": 2.0},
        {**TRIPS[9], "tip_amount": 2.0},
        make_trip(minutes=3),
    ]
    expected = builders.make_star_schema(spark, *TRIPS, *batch)
    warehouse.ensure(STREAMED_FACT)
    upsert_trips(warehouse, builders.cleaned(spark, *TRIPS), expected.dim_zone, 0)
    monkeypatch.setattr(warehouse, "replace_partitions", clear_partition_and_fail)
    with pytest.raises(InterruptedError):
        upsert_trips(warehouse, builders.cleaned(spark, *batch), expected.dim_zone, 1)
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.database}_restarted")
    upsert_trips(restarted, builders.cleaned(spark, *batch), expected.dim_zone, 1)
    assert_same_rows(drop_helper_columns(restarted.read(STREAMED_FACT)), expected.fact)


def test_load_splits_large_file_across_tasks(spark, warehouse, tmp_path, monkeypatch):
    file = builders.write_monthly_file(tmp_path, "2019-03", *TRIPS)
    pq.write_table(pq.read_table(file), file, row_group_size=1)
    monkeypatch.setattr("tripmart.session.SMALL_SCAN_BYTES", file.stat().st_size // 20)
    writes = record_writes(monkeypatch, "total_amount")
    loader = BronzeLoader(warehouse, LandingFolder(spark, str(tmp_path)), RUN_TIMESTAMP)
    loader.load({FileMonth(YELLOW, 2019, 3): "https://trips.example"}, [YELLOW])
    assert count_written_rows(writes) == [10] and max(writes[0].task_rows) <= 3


def test_unpack_parquet_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 100)
    writes = record_writes(monkeypatch, "file_name")
    bundle = spark.range(0, 2000, 1, 1).withColumn("file_name", lit("trips.parquet"))
    unpack_parquet(bundle, "trips.parquet", str(tmp_path))
    assert max(writes[0].task_rows) < 200
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "trips.parquet"))
    ) == collect_sorted(bundle, "id")


def test_import_splits_file_with_many_rows_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 100)
    builders.bronze(spark, *[make_trip()] * 2000).coalesce(1).write.parquet(
        str(tmp_path / "trips")
    )
    writes = record_writes(monkeypatch, "total_amount")
    import_bronze(warehouse, {YELLOW: spark.read.parquet(str(tmp_path / "trips"))})
    assert count_written_rows(writes) == [2000] and max(writes[0].task_rows) < 200


def test_write_both_layouts_writes_each_layout_once(
    spark, data_dir, warehouse, monkeypatch
):
    writes = record_writes(monkeypatch, "total_amount")
    unclustered, clustered = write_both_layouts(spark, data_dir, warehouse).values()
    assert (count_shuffled_rows(writes, "trip_sk"), count_written_rows(writes)) == (
        0,
        [unclustered.count()] * 2,
    )
    assert all(
        ".zstd." in path for path in unclustered.inputFiles() + clustered.inputFiles()
    )


@pytest.mark.parametrize("lookup_bytes", [8 << 20, 100])
def test_clustered_write_uses_single_write_with_many_tasks(
    spark, data_dir, warehouse, monkeypatch, lookup_bytes
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 200)
    monkeypatch.setattr("tripmart.operators.joins.MAX_LOOKUP_BYTES", lookup_bytes)
    writes = record_writes(monkeypatch, "total_amount")
    actual = clustered_write(spark, data_dir, warehouse.root)
    assert count_written_rows(writes) == [actual.count()]
    assert_same_rows(actual, derive_star(spark, data_dir).fact)
    by_file = warehouse.read(FCT_TRIPS).groupBy("_metadata.file_path")
    date_ranges = collect_sorted(
        by_file.agg(F.min("pickup_date"), F.max("pickup_date")).drop("file_path")
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def test_fact_write_does_not_shuffle_surrogate_keys(spark, data_dir, monkeypatch):
    writes = record_writes(monkeypatch, "total_amount")
    actual = fct_trips(spark, data_dir)
    assert (count_shuffled_rows(writes, "trip_sk"), count_written_rows(writes)) == (
        0,
        [actual.count()],
    )


def test_skewed_key_is_deduplicated_before_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tripmart.models.fact.ROWS_PER_TASK", 100)
    trips = [*TRIPS, *(make_trip(tip_amount=float(tip)) for tip in range(1000))]
    trips += [
        make_trip("2019-04-01 08:00:00", trip_distance=miles)
        for miles in (0.0, -0.0, None)
    ]
    expected = builders.make_star_schema(spark, *trips)
    writes = record_writes(monkeypatch, "total_amount")
    actual = write_fact(
        warehouse, FactSources(builders.cleaned(spark, *trips), expected.dim_zone)
    )
    assert (
        count_shuffled_rows(writes, "total_amount")
        < 30 + spark.sparkContext.defaultParallelism
    )
    assert_same_rows(drop_helper_columns(actual), expected.fact)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_sort_based_dedup_matches_aggregate_dedup(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr("tripmart.operators.dedup.row_hash", lambda _: isnull("k"))
    numbers = [None, 0.0, -0.0, 1.5, float("nan")]
    rows = [*product([None, 1], numbers, numbers, [None, 1, 2], [None, "a", "b"])]
    rows += [(2, -0.0, None, None, None)]
    df = spark.createDataFrame(
        rows, "k int, x double, y double, version int, note string"
    )
    keys = ["x", "k", "y"]
    partitioned_df = df.repartitionByRange(3, *get_partition_exprs(df, keys))
    actual, expected = (
        dedup(partitioned_df, keys, ["version"])
        for dedup in (keep_latest_sorted, keep_latest)
    )
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


@pytest.mark.parametrize("is_landed", [False, True])
def test_large_row_group_is_split_without_shuffle(
    warehouse, tmp_path, monkeypatch, is_landed
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 1000)
    monkeypatch.setattr("tripmart.ingest.bronze.ROWS_PER_TASK", 1000, raising=False)
    spark = warehouse.spark
    trips = [make_trip(vendorid=i // 2) for i in range(3100)]
    builders.bronze(spark, *trips).coalesce(1).write.parquet(str(tmp_path / "trips"))
    builders.write_monthly_file(tmp_path, "2019-03", *trips)
    writes = record_writes(monkeypatch, "total_amount")
    if is_landed:
        loader = BronzeLoader(
            warehouse, LandingFolder(spark, str(tmp_path)), RUN_TIMESTAMP
        )
        loader.load({FileMonth(YELLOW, 2019, 3): "https://trips.example"}, [YELLOW])
    else:
        import_bronze(warehouse, {YELLOW: spark.read.parquet(str(tmp_path / "trips"))})
    assert (
        count_shuffled_rows(writes, "total_amount") == 0
        and max(writes[0].task_rows) <= 1000
    )
    actual = read_bronze(warehouse, [YELLOW])[YELLOW]
    assert collect_sorted(actual, "vendorid") == [(row["vendorid"],) for row in trips]


def test_write_fact_scans_bronze_in_small_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    def record_scans_and_replace(table, df):
        scans = (
            node
            for node in get_executed_operators(df)
            if "Scan parquet" in node.nodeName()
        )
        partition_counts.extend(scan.inputRDD().getNumPartitions() for scan in scans)
        Warehouse.replace(warehouse, table, df)

    folder = str(tmp_path / "trips")
    partition_counts = []
    expected = builders.make_star_schema(spark, *TRIPS)
    builders.cleaned(spark, *TRIPS).coalesce(1).write.parquet(folder)
    monkeypatch.setattr(
        "tripmart.session.SMALL_SCAN_BYTES", warehouse.files.size(folder) // 5
    )
    monkeypatch.setattr(warehouse, "replace", record_scans_and_replace)
    actual = write_fact(
        warehouse, FactSources(spark.read.parquet(folder), expected.dim_zone)
    )
    assert min(partition_counts) >= 5
    assert_same_rows(drop_helper_columns(actual), expected.fact)


def test_clustered_write_orders_each_file_with_single_sort(
    spark, data_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.operators.spread.ROWS_PER_TASK", 1000)
    writes = record_writes(monkeypatch, "total_amount")
    clustered_write(spark, data_dir, warehouse.root)
    assert sum("total_amount" in names for names in writes[0].sorts) == 1
    columns = ["_metadata.file_path", "_metadata.row_index", *CLUSTER_ORDER]
    rows = collect_sorted(
        warehouse.read(FCT_TRIPS).select(*columns).fillna("", "pu_zone_sk")
    )
    assert all(a[2:] <= b[2:] for a, b in pairwise(rows) if a[0] == b[0])
