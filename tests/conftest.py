import inspect
import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.awkward import write_edge_case_inputs
from tripmart.ingest.grid import BACKFILL
from tripmart.session import build_session
from tripmart.storage.warehouse import Warehouse

# Test inputs are too small to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone; results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(autouse=True)
def bounded_collects(monkeypatch):
    """Fail any test in which the library collects more rows than a control table has."""
    original_collect = DataFrame.collect

    def checked_collect(df):
        rows = original_collect(df)
        caller = inspect.currentframe().f_back.f_globals["__name__"]
        assert not caller.startswith("tripmart") or len(rows) <= BACKFILL.size, caller
        return rows

    monkeypatch.setattr(DataFrame, "collect", checked_collect)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample with edge-case rows added."""
    input_dir = tmp_path_factory.mktemp("inputs")
    write_edge_case_inputs(sample_root / "sf0.001", input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def larger_dir(sample_root) -> str:
    """Return the path to a sample with enough trips for statistical tests."""
    return str(sample_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house's root"))
