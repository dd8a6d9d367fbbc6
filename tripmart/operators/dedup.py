"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lag, lit, row_number

from tripmart.functions.keys import row_hash
from tripmart.schemas import quoted, type_kind


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` values for each key; nulls rank lowest.

    Null keys compare equal. Ties are broken by the remaining columns, so the result is independent
    of input order. Using an aggregate removes duplicates before the shuffle, even for skewed keys,
    and lets Spark prune the ``max`` entirely when a downstream query selects only the keys.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *order)]
    struct_fields = ", ".join(quoted(name) for name in (*order, *tiebreak_cols))
    latest = rows.groupBy(*keys).agg(expr(f"max(struct({struct_fields})) AS _latest"))
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in rows.columns
        )
    )


def get_partition_exprs(rows: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the partition expressions for `keep_latest_sorted`.

    Floating-point keys are combined into one trailing hash, because partitioning a window directly
    by a floating-point column would trigger another shuffle.
    """
    float_keys = _get_floating_point_keys(rows, keys)
    non_float_cols = [col(quoted(name)) for name in keys if name not in float_keys]
    return [*non_float_cols, row_hash(float_keys)] if float_keys else non_float_cols


def keep_latest_sorted(
    placed: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_latest`, for rows already partitioned by `get_partition_exprs`.

    This sorts once where the aggregate sorts twice, and leaves each partition sorted by those
    expressions. Floating-point keys are compared by value, so hash collisions never merge keys.
    """
    float_keys = _get_floating_point_keys(placed, keys)
    tiebreak_cols = [name for name in placed.columns if name not in (*keys, *order)]
    float_cols = {name: col(quoted(name)) for name in float_keys}
    sort_exprs = (desc_nulls_last(quoted(name)) for name in (*order, *tiebreak_cols))
    window = Window.partitionBy(*get_partition_exprs(placed, keys)).orderBy(
        *float_cols.values(), *sort_exprs
    )
    is_latest = row_number().over(window) == 1
    for column in float_cols.values():
        is_latest |= ~lag(column).over(window).eqNullSafe(column)
    latest = (
        placed.withColumn("_is_latest", is_latest)
        .filter("_is_latest")
        .drop("_is_latest")
    )
    # Add zero to normalize -0.0 to 0.0, matching groupBy.
    zero = lit(0).cast("float")
    return latest.withColumns(
        {name: column + zero for name, column in float_cols.items()}
    )


def _get_floating_point_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [name for name in keys if type_kind(dtypes[name]) == "floating"]
