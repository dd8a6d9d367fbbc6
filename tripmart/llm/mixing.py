"""Resample corpus sources to target weights, using whole documents and a cap on repeats."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tripmart.llm.frames import unique_column_name, get_shuffle_partitions, store
from tripmart.llm.knapsack import fit_budget
from tripmart.operators.running import running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Must match the stored type exactly so that the join and the window share one shuffle.
_CELL_SCHEMA = "struct<source: string, size: bigint, stratum: bigint>"


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0
) -> WeightFunction:
    """Weight sources by name; unlisted sources and the null source get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        values = lit([float(weight) for weight in weights.values()])
        mapped_weight = try_element_at(
            map_from_arrays(lit(list(weights)), values), "source"
        )
        return sources.withColumn(
            "weight", coalesce(mapped_weight, lit(default_weight))
        )

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.selectExpr("*", "isnull(source) AS is_last", "1 AS one")
        ranked = running_totals(rank_input, [], ["is_last", "source"], {"rank": "one"})
        weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_idx)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` is a token count and defaults to the number of words separated by ASCII whitespace.
    The total budget, ``share`` times the corpus size, is allocated to sources by weight. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed.
    A source is included for as many full epochs as its target allows. The remaining budget is
    filled by choosing a document count for each exact size (`fit_budget`), and documents of the
    same size are sampled by a hash of the seed, id and text.

    Null and empty texts have size 0 and no copies. A null source is treated as a regular source.
    Duplicate rows are counted and sampled individually. Results are deterministic regardless of
    partitioning.
    Empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    if share < 0 or max_repeats < 1 or seed < 0:
        raise ValueError(
            "share and seed cannot be negative, and max_repeats must be at least 1"
        )
    size = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")) if size is None else size
    cell_col, hash_col, plan_col = (
        unique_column_name(docs, name) for name in ("cell", "lot", "plan")
    )
    # Bucket same-size documents by the high bits of the hash, so no single task ranks them all.
    stratum = shiftright(hash_col, 64 - (4 * get_shuffle_partitions(docs)).bit_length())
    keyed_docs = docs.withColumn(
        hash_col, xxhash64(lit(seed), "doc_id", "text")
    ).withColumn(
        cell_col, struct("source", greatest(size, lit(0)), stratum).cast(_CELL_SCHEMA)
    )
    cell_counts = store(
        keyed_docs.groupBy(cell_col).count().select(f"{cell_col}.*", "count")
    )
    plans = store(
        _plan_cell_sampling(
            cell_counts,
            _compute_source_targets(cell_counts, weight_fn, share, max_repeats),
            seed,
        )
    )

    rank = row_number().over(Window.partitionBy(cell_col).orderBy(hash_col, "doc_id"))
    output_columns = {
        "size": col(cell_col)["size"],
        "source_size": col(plan_col)["source_size"],
        "target": col(plan_col)["target"],
        "copies": col(plan_col)["epochs"]
        + (rank <= col(plan_col)["drawn"]).cast("bigint"),
    }
    return (
        keyed_docs.join(plans.toDF(cell_col, plan_col), cell_col)
        .withColumns(output_columns)
        .drop(cell_col, hash_col, plan_col)
    )


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, numbered by ``copy``."""
    copy_number = explode(sequence(lit(1), "copies"))
    return planned_docs.filter("copies > 0").withColumn("copy", copy_number)


def _compute_source_targets(
    cell_counts: DataFrame, weight_fn: WeightFunction, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``.

    The loop terminates because every iteration but the last caps at least one more source.
    """
    source_sizes = store(
        cell_counts.groupBy("source").agg(expr("sum(size * count) AS source_size"))
    )
    sources = store(weight_fn(source_sizes))
    max_target = col("source_size") * max_repeats
    is_capped, prev_num_capped = lit(False), -1
    while True:
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        allocation = (
            col("weight") * remaining_budget / uncapped_weight
            if uncapped_weight
            else lit(0)
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = when(is_capped, max_target).otherwise(
                least(max_target, allocation)
            )
            return sources.select(
                "source", "source_size", target.cast("double").alias("target")
            )
        is_capped = allocation > max_target
        prev_num_capped = num_capped


def _plan_cell_sampling(
    cell_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each cell's full ``epochs`` and how many documents get an extra copy (``drawn``)."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    size_counts = cell_counts.groupBy(source_key, "size").agg(
        F.sum("count").alias("count")
    )
    keyed_targets = targets.select(
        source_key, "source_size", "target", xxhash64("source").alias("salt")
    )
    # Groups stay small: a source with n tokens has fewer than sqrt(2n) + 1 distinct sizes.
    quotas = (
        size_counts.join(keyed_targets, "origin")
        .selectExpr("origin.source", "size", "count", "source_size", "target", "salt")
        .groupBy("source")
        .applyInArrow(
            lambda group: _fit_source_budget(group, seed),
            "source string, size long, source_size long, target double, epochs long, quota long",
        )
    )
    strata_window = Window.partitionBy("origin", "size").orderBy("stratum")
    remaining_quota = col("quota") - F.sum("count").over(strata_window) + col("count")
    quotas = quotas.withColumn("origin", source_key).drop("source")
    return (
        cell_counts.withColumn("origin", source_key)
        .join(quotas, ["origin", "size"])
        .select(
            struct("source", "size", "stratum").alias("cell"),
            struct(
                "source_size", "target", "epochs", remaining_quota.alias("drawn")
            ).alias("plan"),
        )
    )


def _fit_source_budget(size_counts: pa.Table, seed: int) -> pa.Table:
    size_counts = size_counts.sort_by("size")
    sizes = size_counts["size"].to_numpy()
    counts = size_counts["count"].to_numpy()
    source_size = size_counts["source_size"][0].as_py()
    target = size_counts["target"][0].as_py()
    epochs, quotas = np.zeros((2, len(size_counts)), np.int64)
    if source_size:
        has_tokens = sizes > 0
        rng = np.random.default_rng([seed, size_counts["salt"][0].as_py() % 2**64])
        epochs[has_tokens], remainder = divmod(target, source_size)
        quotas[has_tokens] = fit_budget(
            sizes[has_tokens], counts[has_tokens], remainder, rng
        )
    result = size_counts.select(["source", "size", "source_size", "target"])
    return result.append_column("epochs", [epochs]).append_column("quota", [quotas])
