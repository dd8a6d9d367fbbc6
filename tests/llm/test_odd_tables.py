"""Test every operator with empty input, edge-case rows and column name collisions."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df
from tripmart.llm import frames
from tripmart.llm.contamination import find_contamination
from tripmart.llm.jaccard import jaccard_join
from tripmart.llm.language import identify_language, train_language_model
from tripmart.llm.lines import dedup_lines
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.queries import standard_mix
from tripmart.llm.secret_scan import scan_secrets
from tripmart.llm.tokens import count_tokens
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model

EDGE_CASE_ROWS = [
    *[(1, "the same row twice, with words enough for a shingle", "en", "a")] * 2,
    (1, "another text under the same id", None, "a"),
    (None, "a text without an id", "de", None),
    (2, "", "en", "b"),
    (None, None, None, None),
]
INTERNAL_COLUMN_NAMES = (
    "row _fields _cell _lot _plan _document _lines batch salt draw toxic id".split()
)


def language(docs):
    return identify_language(docs, train_language_model(docs))


def tokens(docs):
    return count_tokens(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def toxicity(docs):
    labels_df = docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic", "text")
    return score_toxicity(docs, train_toxicity_model(docs, labels_df))


# Maps each operator name to its function and the output columns it computes.
OPERATORS = {
    "pseudonyms": (lambda docs: pseudonymize(docs, "made up"), "n_replaced spans"),
    "language": (language, "lang_pred score"),
    "jaccard": (lambda docs: jaccard_join(docs).classes(), "n_shingles component_id"),
    "tokens": (tokens, "n_bytes n_tokens"),
    "contamination": (
        lambda docs: find_contamination(docs, docs.withColumn("item_id", docs.doc_id)),
        "n_words n_hit spans items",
    ),
    "toxicity": (toxicity, "score evidence"),
    "lines": (dedup_lines, "n_lines n_removed"),
    "mixing": (standard_mix, "size source_size target copies"),
    "secrets": (scan_secrets, "findings"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_column_collisions_and_empty_inputs(spark, name):
    operator = OPERATORS[name][0]
    output_columns = OPERATORS[name][1].split()
    extra_columns = [
        *INTERNAL_COLUMN_NAMES,
        "a.b",
        *(column.upper() for column in output_columns),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2)
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit("own")))

    result = operator(docs).toArrow()
    assert result.num_rows == (4 if name == "jaccard" else len(EDGE_CASE_ROWS))
    for column in output_columns:
        assert all(value not in (None, "own") for value in result[column].to_pylist())
    if name not in ("jaccard", "secrets"):
        assert result.num_columns == len(docs.columns)
        assert all(
            set(result[extra_column].to_pylist()) == {"own"}
            for extra_column in [*INTERNAL_COLUMN_NAMES, "a.b"]
        )

    assert operator(docs.where("doc_id = 2")).toArrow().num_rows == 1
    empty_result = operator(docs.limit(0)).toArrow()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )


@pytest.mark.parametrize("operator", [dedup_lines, scan_secrets])
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, operator):
    intermediate_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result_df = operator(make_documents_df(spark, EDGE_CASE_ROWS))
    for step_df in [*intermediate_dfs, result_df]:
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
