from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import list_table_files, table, collect_sorted
from tests.plan_metrics import record_writes
from tripmart.storage.compaction import compact
from tripmart.storage.warehouse import Table, Warehouse

NUMBERS_TABLE = Table("numbers", {"v": "int", "p": "int"}, partition_by="p")
ROWS = [(1, 1), (1, 1), (2, 2), (3, 3), (3, 3), (None, 1)]


@pytest.fixture
def in_batches(spark, warehouse) -> set:
    """Write two files each to partitions 1 and 3, and one file to partition 2."""
    for batch in (ROWS[::2], ROWS[1::2]):
        warehouse.append(
            NUMBERS_TABLE, table(spark, "v int, p int", *batch).coalesce(1)
        )
    return list_table_files(warehouse, NUMBERS_TABLE)


def test_compaction_is_idempotent_and_only_rewrites_fragmented_partitions(
    warehouse, in_batches
):
    marker_path = f"{warehouse.location(NUMBERS_TABLE)}/p=1/_LOADED"
    warehouse.files.touch(marker_path)
    assert compact(warehouse, NUMBERS_TABLE, small_bytes=10) == []
    assert compact(warehouse, NUMBERS_TABLE) == [1, 3]
    files = list_table_files(warehouse, NUMBERS_TABLE)
    assert len(files) == 3 and [partition for partition, _ in files & in_batches] == [2]
    assert collect_sorted(
        warehouse.read(NUMBERS_TABLE)
    ) == ROWS and warehouse.files.exists(marker_path)
    assert compact(warehouse, NUMBERS_TABLE) == []
    (outdated_dir,) = warehouse.outdated_locations()
    assert warehouse.files.names(outdated_dir) == ["p=1", "p=3"]


def test_interrupted_swap_recovers_without_data_loss_or_duplication(
    spark, warehouse, in_batches
):
    move_fns = iter([warehouse.files.move, Mock(side_effect=InterruptedError)])
    warehouse.files.move = lambda *paths: next(move_fns)(*paths)
    with pytest.raises(InterruptedError):
        compact(warehouse, NUMBERS_TABLE)
    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_restarted"
    )
    assert compact(restarted_warehouse, NUMBERS_TABLE) == [3]
    assert collect_sorted(restarted_warehouse.read(NUMBERS_TABLE)) == ROWS


def test_compaction_keeps_original_files_when_output_is_missing_rows(
    warehouse, in_batches, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    lossy_writer = warehouse.read(NUMBERS_TABLE).distinct().write
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda _, path, **kwargs: write_parquet(lossy_writer, path, **kwargs),
    )
    with pytest.raises(OSError, match="do not hold all"):
        compact(warehouse, NUMBERS_TABLE)
    assert list_table_files(warehouse, NUMBERS_TABLE) == in_batches


def test_compaction_writes_one_file_per_task(spark, warehouse, monkeypatch):
    for batch in range(2):
        batch_df = table(
            spark, "v int, p int", *((batch, partition) for partition in range(12))
        )
        warehouse.append(NUMBERS_TABLE, batch_df.coalesce(1))
    writes = record_writes(monkeypatch, "v")
    compact(warehouse, NUMBERS_TABLE)
    assert [write.task_rows for write in writes] == [[2] * 12]
