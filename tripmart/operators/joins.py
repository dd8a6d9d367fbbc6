"""Join and union helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from tripmart.functions.keys import row_hash
from tripmart.session import estimated_bytes

MAX_BROADCAST_ROWS = 500_000
MAX_LOOKUP_BYTES = 8 << 20
SALTS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def is_lookup(rows: DataFrame) -> bool:
    """Return whether `broadcast_lookup` would broadcast the table, avoiding a shuffle join."""
    return estimated_bytes(rows) <= MAX_LOOKUP_BYTES


def broadcast_lookup(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within the limit; runs no Spark job.

    This avoids shuffling trips by zone even when automatic broadcast joins are disabled.
    Larger tables and tables of unknown size fall back to Spark's shuffle join.
    """
    return broadcast(rows) if is_lookup(rows) else rows


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], max_summary_rows: int
) -> DataFrame:
    """Join ``rows`` to an aggregate derived from them, whose size Spark cannot estimate.

    ``max_summary_rows`` is an upper bound supplied by the caller. If it is within the broadcast
    limit, the summary is broadcast and ``rows`` is not shuffled. Otherwise the join keys are
    salted to distribute hot keys across tasks.
    """
    if max_summary_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary), list(join_keys))
    salted = rows.withColumn("_salt", pmod(row_hash(rows.columns), SALTS))
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")
