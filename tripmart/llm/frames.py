"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    pmod,
    transform,
    xxhash64,
)

from tripmart.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory with shuffle file cleanup enabled.

    Without cleanup, shuffle files from every step of an operator would accumulate on the executors.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, *agg_exprs: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window but without one partition per group.

    Rows are salted by a hash of ``salt_by``. Each group's aggregates are replicated only to the
    salts it uses, so small groups incur no needless copies. Keys must not be null.
    """
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df)))
    groups = salted.groupBy(*keys).agg(*agg_exprs, collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
