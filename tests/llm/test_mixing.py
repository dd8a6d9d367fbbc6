import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.llm.corpus import make_documents_df, collect_by_doc_id
from tests.plan_metrics import get_executed_operators
from tripmart.llm.knapsack import bounded_subset_sum, fit_budget
from tripmart.llm.mixing import named_weights, plan_mix, explode_copies
from tripmart.llm.queries import standard_mix


def collect_source_totals(plan_df):
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        expr("sum(size * copies)")
    )
    return {source: tuple(rest) for source, *rest in totals_df.collect()}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.floats(0, 300),
)
def test_bounded_subset_sum_finds_nearest_sum(counts_by_length, target):
    lengths, counts = np.array(list(counts_by_length.items())).T
    min_error = min(
        abs(lengths @ choice - target)
        for choice in product(*(range(n + 1) for n in counts))
    )
    selected_counts = bounded_subset_sum(lengths, counts, target)
    assert (selected_counts <= counts).all() and abs(
        lengths @ selected_counts - target
    ) == pytest.approx(min_error)


@pytest.mark.parametrize("count", [1, 10**7])
def test_meets_budget_without_document_length_bias(count):
    lengths = np.arange(1, 2001)
    counts = np.full(2000, count)
    budget = int(0.3 * (lengths @ counts)) + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget and (selected_counts <= counts).all()
    np.testing.assert_allclose(
        selected_counts.reshape(2, -1).mean(axis=1) / count, 0.3, atol=0.05
    )


def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(11)
    rows = [(0, None, "a"), (1, " ", None), *[(2, "w", "B")] * 2]
    for source, remaining_words in {"B": 198, "a": 900, "é": 2000, None: 6900}.items():
        while remaining_words:
            size = min(remaining_words, rng.choice([7, 7, rng.randint(1, 60)]))
            rows.append((len(rows), "w\t" * size, source))
            remaining_words -= size
    docs = make_documents_df(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    plan_df = standard_mix(docs)
    # The first two sources are capped at 2,200 of the 15,000 words; the others split the rest 1:5.
    assert collect_source_totals(plan_df) == {
        "B": (200, 400, 400),
        "a": (900, 1800, 1800),
        "é": (2000, pytest.approx(12_800 / 6), 2133),
        None: (6900, pytest.approx(12_800 * 5 / 6), 10_667),
    }
    copies = collect_by_doc_id(plan_df, "copies")
    assert copies[:4] == [0, 0, 2, 2] and set(copies[4:]) == {1, 2}
    assert collect_by_doc_id(standard_mix(docs.repartition(3)), "copies") == copies
    assert explode_copies(plan_df).count() == sum(copies)


def test_supports_named_weights_custom_size_column_and_seed(spark):
    docs = make_documents_df(
        spark, [(n, "x" * 10, None, "abc"[n % 3]) for n in range(90)]
    )
    weights = named_weights({"a": 3, "b": 1})
    seed1_df, seed2_df = (
        plan_mix(docs, weights, 0.4, 1, seed, col("n_chars")) for seed in (1, 2)
    )
    assert collect_source_totals(seed1_df) == {
        "a": (300, 270, 270),
        "b": (300, 90, 90),
        "c": (300, 0, 0),
    }
    assert collect_by_doc_id(seed1_df, "copies") != collect_by_doc_id(
        seed2_df, "copies"
    )


def test_text_column_is_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_df = plan_mix(
        make_documents_df(session, [(1, "a b", None, "a")]), named_weights({"a": 1})
    )
    shuffles = [
        node
        for node in get_executed_operators(plan_df)
        if node.nodeName() == "Exchange"
    ]
    assert sum("text#" in node.output().toString() for node in shuffles) == 1
