from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import table, collect_sorted
from tripmart.storage.files import Files
from tripmart.storage.scratch import get_checkpoint_folder
from tripmart.storage.warehouse import Table, Warehouse

UNPARTITIONED_TABLE = Table("plain", {"v": "int", "p": "int"})
PARTITIONED_TABLE = Table("parted", {"v": "int", "p": "int"}, partition_by="p")


def make_numbers_df(spark, *rows):
    return table(spark, "v int, p int", *rows)


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "int(if(id = 3, raise_error('on purpose'), id)) AS v", "1 AS p"
    )


def reopen_warehouse(warehouse):
    """Simulate a new process by opening the same root under a database with no registered tables."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_reopened")


@pytest.mark.parametrize("declared", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_replace_can_read_target_table_and_preserves_data_on_failure(
    spark, warehouse, declared
):
    warehouse.replace(declared, make_numbers_df(spark, (1, 1), (2, 2)))
    warehouse.replace(declared, warehouse.read(declared).filter("v = 2"))
    with pytest.raises(PySparkException):
        warehouse.replace(declared, make_failing_df(spark))
    assert collect_sorted(
        spark.sql(f"SELECT * FROM {warehouse.full_name(declared)}")
    ) == [(2, 2)]
    assert collect_sorted(reopen_warehouse(warehouse).read(declared)) == [(2, 2)]


@pytest.mark.parametrize("declared", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_catalog_reflects_external_table_replacement(spark, warehouse, declared):
    warehouse.replace(declared, make_numbers_df(spark, (1, 1)))
    reopen_warehouse(warehouse).replace(declared, make_numbers_df(spark, (2, 2)))
    assert collect_sorted(warehouse.read(declared)) == [(2, 2)]


def test_replace_and_clear_affect_only_target_partitions(spark, warehouse):
    warehouse.append(PARTITIONED_TABLE, make_numbers_df(spark, (1, 1), (2, 2), (3, 3)))
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_numbers_df(spark, (20, 2), (40, 4))
    )
    warehouse.clear_partitions(PARTITIONED_TABLE, [3, 5])
    with pytest.raises(PySparkException):
        warehouse.replace_partitions(PARTITIONED_TABLE, make_failing_df(spark))
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == [
        (1, 1),
        (20, 2),
        (40, 4),
    ]


def test_interrupted_rewrite_resumes_from_staged_copy(spark, warehouse, monkeypatch):
    def double_values(source_warehouse):
        return source_warehouse.read(PARTITIONED_TABLE).selectExpr("v * 2 AS v", "p")

    def clear_partition_and_fail(*_):
        warehouse.clear_partitions(PARTITIONED_TABLE, [1])
        raise InterruptedError

    warehouse.append(PARTITIONED_TABLE, make_numbers_df(spark, (1, 1), (2, 2)))
    monkeypatch.setattr(warehouse, "replace_partitions", clear_partition_and_fail)
    with pytest.raises(InterruptedError):
        warehouse.rewrite_partitions(
            PARTITIONED_TABLE, double_values(warehouse), "doubling"
        )
    reopened_warehouse = reopen_warehouse(warehouse)
    reopened_warehouse.rewrite_partitions(
        PARTITIONED_TABLE, double_values(reopened_warehouse), "doubling"
    )
    assert collect_sorted(reopened_warehouse.read(PARTITIONED_TABLE)) == [
        (2, 1),
        (4, 2),
    ]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, warehouse):
    warehouse.append(PARTITIONED_TABLE, make_numbers_df(spark, (1, 1)))
    old_files = set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    evolved_table = Table(
        PARTITIONED_TABLE.name, {"fee": "double", **PARTITIONED_TABLE.columns}, "p"
    )
    warehouse.ensure(evolved_table)
    warehouse.append(
        evolved_table, table(spark, "fee double, v int, p int", (0.5, 2, 1))
    )
    assert collect_sorted(warehouse.read(evolved_table)) == [(0.5, 2, 1), (None, 1, 1)]
    assert old_files < set(warehouse.read(evolved_table).inputFiles())


def test_read_raises_until_table_is_created(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(UNPARTITIONED_TABLE)
    warehouse.ensure(UNPARTITIONED_TABLE)
    assert collect_sorted(warehouse.read(UNPARTITIONED_TABLE)) == []


def test_run_prunes_only_its_own_old_versions(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, make_numbers_df(spark, (0, 0)))
    reopened_warehouse = reopen_warehouse(warehouse)
    for value in range(3):
        reopened_warehouse.replace(
            UNPARTITIONED_TABLE, make_numbers_df(spark, (value, 0))
        )
    assert warehouse.files.names(f"{warehouse.root}/plain") == [
        "v000001",
        "v000003",
        "v000004",
    ]


def test_discard_rejects_unowned_paths(spark, tmp_path):
    with pytest.raises(PermissionError):
        Files(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
