import math
import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, generate_text, make_texts_df
from tripmart.llm.block_max import BlockMaxIndex, SparseRows
from tripmart.llm.queries import toxicity_scores
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model
from tripmart.sources.inputs import Inputs
from tripmart.sources.literals import literal_table

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
# Nonsense words used as placeholders for real insults.
INSULTS = ["grumbek", "snarvel", "plonket", "zörb"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    row_indices, term_indices = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(row_indices, np.arange(len(matrix) + 1)),
        term_indices,
        matrix[row_indices, term_indices],
    )


@pytest.mark.parametrize("block_rows", [1, 16, 1000])
def test_block_max_index_returns_exact_nearest_neighbors(block_rows):
    rng = np.random.default_rng(block_rows)
    # Small integer weights produce many exact ties.
    examples, queries = rng.choice([0.0, 1.0, 2.0], (2, 600, 25), p=[0.9, 0.06, 0.04])
    dot_products = queries @ examples.T
    expected_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    expected_scores = np.take_along_axis(dot_products, expected_indices, axis=1)
    indices, scores = BlockMaxIndex(to_sparse_rows(examples), 25, block_rows).nearest(
        to_sparse_rows(queries), 7
    )
    np.testing.assert_array_equal(scores, expected_scores)
    np.testing.assert_array_equal(
        indices, np.where(expected_scores > 0, expected_indices, -1)
    )


def test_scores_and_evidence_for_unseen_texts(spark):
    rng = random.Random(10)
    labels = [int(doc_id % 4 == 0) for doc_id in range(240)]
    texts = [
        " ".join([generate_text(rng, 40), *rng.choices(INSULTS, k=3 * label)])
        for label in labels
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    labels_df = literal_table(
        spark, LABEL_COLUMNS, [*enumerate(labels[:200]), *edge_case_labels]
    )
    model = train_toxicity_model(
        make_texts_df(spark, [*texts, None]), labels_df, max_examples=160
    )

    idf = dict(
        zip(model.vectorize.vocabulary.to_pylist(), model.vectorize.idf, strict=True)
    )
    doc_frequency = sum("zörb" in text for text in texts)
    assert idf["zörb"] == pytest.approx(1 + math.log(242 / (1 + doc_frequency)))

    unseen_texts = [
        "filler " * 100_000 + "ZÖRB, grumbek!",
        "nothing wrong here",
        "",
        None,
    ]
    toxic_row, *non_toxic_rows = collect_by_doc_id(
        score_toxicity(make_texts_df(spark, unseen_texts), model), "score", "evidence"
    )
    assert (
        toxic_row[0] > 0.9
        and [labels[example.doc_id] for example in toxic_row[1]] == [1] * 9
    )
    assert (
        non_toxic_rows == [(non_toxic_rows[0][0], [])] * 3
        and non_toxic_rows[0][0] < 0.05
    )


def test_scores_are_zero_without_labels(spark):
    docs_df = make_texts_df(spark, ["grumbek", None])
    model = train_toxicity_model(docs_df, literal_table(spark, LABEL_COLUMNS))
    assert collect_by_doc_id(score_toxicity(docs_df, model), "score") == [0.0, 0.0]


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_root):
    inputs = Inputs(spark, str(sample_root / "sf0.1"))
    held_out_df = toxicity_scores(spark, inputs.folder).filter("held_out")
    f1, bias = (
        held_out_df.join(inputs.table("labels"), "doc_id")
        .selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)", "avg(score - toxic)"
        )
        .first()
    )
    assert f1 > 0.9 and abs(bias) < 0.02
