import math
import random

import pytest
from pyspark.sql.functions import lit

from tripmart.llm.top_k import quantize, top_k
from tripmart.sources.literals import literal_table

COLUMNS = {"vec_id": "bigint", "vector": "array<bigint>"}


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search(spark, queries, candidates, k, **options):
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "query", "squared_length"], lit("own")
    )
    queries, candidates = (
        literal_table(spark, COLUMNS, rows).withColumns(conflicting_columns)
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k(queries, candidates, k, **options).collect()))


@pytest.mark.parametrize(
    "largest, block_cells", [(1, 4000), (300, 10**6), (2**28, 10**6)]
)
def test_top_k_matches_brute_force_with_ties(spark, largest, block_cells):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest) if vec_id % 3 else largest
                for _ in range(6)
            ],
        )
        for vec_id in rng.sample(range(-100, 200), 300)
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    actual = search(spark, queries, rows, 7, block_cells=block_cells)
    assert actual == sorted(brute_force_top_k(queries, rows, 7))


def test_top_k_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [0, 1, 9]), (4, [0, 1, 9])]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [5, 5]), (7, [2**40, 0])]
    assert search(spark, rows, rows, 10) == sorted(
        brute_force_top_k(valid_rows[:4], valid_rows, 10)
    )


def test_top_k_returns_no_rows_for_empty_input(spark):
    assert search(spark, [], [], 3) == search(spark, [(1, [1])], [], 3) == []


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vector = lit([0.5, -0.001, math.nan, -math.inf, 1e300])
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
