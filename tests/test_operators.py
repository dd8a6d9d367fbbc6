import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import table, collect_sorted
from tripmart.operators.conform import conform
from tripmart.operators.dedup import keep_latest
from tripmart.operators.diff import count_differences
from tripmart.operators.impute import impute_medians, upper_medians
from tripmart.operators.joins import MAX_BROADCAST_ROWS, join_summary
from tripmart.operators.kmeans import k_means
from tripmart.operators.running import running_totals
from tripmart.operators.spread import rebalance_by


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small test partitions are not merged into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_conform_matches_names_adds_missing_columns_and_drops_extras(spark):
    df = table(spark, "a string, b double", ("x", 2.0)).toDF("extra.note", " SEATS ")
    conformed_df = conform(df, {"fee": "double", "seats": "int"})
    assert conformed_df.dtypes == [("fee", "double"), ("seats", "int")]
    assert collect_sorted(conformed_df) == [(None, 2)]


def test_keep_latest_groups_null_keys_and_ranks_null_last(spark):
    rows = [
        (None, 1, "a"),
        (None, 2, "b"),
        (1, None, "z"),
        (1, 0, "c"),
        (2, 5, "d"),
        (2, 5, "e"),
    ]
    latest_df = keep_latest(
        table(spark, "k int, v int, s string", *rows).repartition(3), ["k"], ["v"]
    )
    assert collect_sorted(latest_df) == [(1, 0, "c"), (2, 5, "e"), (None, 2, "b")]


def test_diff_counts_duplicates_and_is_null_safe(spark):
    old_df = table(spark, "g int, v int", (1, None), (1, None), (1, 5), (2, 5))
    new_df = table(spark, "g int, v int", (1, None), (1, None), (1, None), (1, 6))
    assert collect_sorted(count_differences(old_df, new_df, ["g"])) == [
        (1, 3, 4, 2, 2, 1),
        (2, 1, 0, 0, 0, 1),
    ]


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    deltas = [random.Random(seed).randint(-5, 9) for seed in range(300)]
    rows = [("busy", *pair) for pair in enumerate(deltas)] + [("quiet", 0, 4)]
    totals_df = running_totals(
        table(spark, "g string, at int, n int", *rows), ["g"], ["at"], {"s": "n"}
    )
    assert [row[-1] for row in collect_sorted(totals_df)] == [*accumulate(deltas), 4]


@pytest.mark.parametrize("size", [200, 201])
def test_upper_median_matches_sort_based_reference(spark, many_partitions, size):
    values = [random.Random(seed).gauss(0, 50) for seed in range(size)] + [-7.0] * 100
    medians = upper_medians(table(spark, "x double", *zip(values)), ["x"])
    assert medians == {"x": sorted(values)[len(values) // 2]}


def test_imputation_preserves_types_and_leaves_all_null_column_unchanged(spark):
    rows = [(n, float(n), None) for n in (1, 2, 3, 4)] + [(None, float("nan"), None)]
    source_df = table(spark, "n int, x double, empty double", *rows)
    imputed_df = impute_medians(source_df, source_df.columns)
    assert imputed_df.dtypes == source_df.dtypes
    assert collect_sorted(imputed_df) == [(n, float(n), None) for n in (1, 2, 3, 3, 4)]


@pytest.mark.parametrize("bound", [3, MAX_BROADCAST_ROWS + 1])
def test_broadcast_and_salted_summary_joins_return_same_rows(spark, bound):
    df = table(spark, "k int, v int", *((min(value, 2), value) for value in range(100)))
    joined_df = join_summary(df, df.groupBy("k").count(), ["k"], bound)
    assert collect_sorted(joined_df) == [
        (0, 0, 1),
        (1, 1, 1),
        *((2, value, 98) for value in range(2, 100)),
    ]


def test_rebalance_distributes_duplicate_rows_evenly(spark):
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        "if(id < 3000, 0, id DIV 100) AS month"
    )
    partition_sizes_df = (
        rebalance_by(skewed_df, "month").groupBy(spark_partition_id()).count()
    )
    assert sum(size for _, size in collect_sorted(partition_sizes_df)) == 6000
    assert max(size for _, size in collect_sorted(partition_sizes_df)) < 1500


def test_rebalance_is_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(0, 2000, 1, 4).selectExpr("id", "0 AS month")
    assignments_df = rebalance_by(df, "month").select("id", spark_partition_id())
    original_assignments = collect_sorted(assignments_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(assignments_df) == original_assignments


def test_k_means_recovers_clusters_missing_from_initial_assignment(spark):
    centers = np.array([(0, 0), (0, 9), (9, 0), (9, 9)]).repeat(5, axis=0)
    vectors = centers + np.random.default_rng(1).normal(0, 0.1, centers.shape)
    points_df = table(spark, "id int, v array<double>", *enumerate(vectors.tolist()))
    clusters = [
        cluster
        for _, cluster in collect_sorted(
            k_means(points_df, "v", lit(0), 4), "id", "cluster"
        )
    ]
    assert sorted(clusters[::5]) == [0, 1, 2, 3]
    assert clusters == list(np.repeat(clusters[::5], 5))


def test_k_means_uses_no_more_clusters_than_distinct_points(spark):
    points_df = table(spark, "v array<double>", ([0.1],), ([0.1],), ([0.1],), ([0.7],))
    assert len(set(collect_sorted(k_means(points_df, "v", lit(0), 4), "cluster"))) == 2
    assert collect_sorted(k_means(points_df.limit(0), "v", lit(0), 4)) == []
