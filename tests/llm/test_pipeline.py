import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import make_documents_df, collect_by_doc_id, generate_text
from tripmart.llm.frames import store
from tripmart.sources.literals import literal_table

QUESTION = generate_text(random.Random(13), 14)
FOOTER = "all rights to these made-up words are reserved"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = literal_table(
        spark, {"item_id": "bigint", "text": "string"}, [(1, QUESTION)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = random.Random(14)
    langs = ["north", "east"] * 10
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang, "ab"[n % 2])
        for n, lang in enumerate(langs)
    ]
    edge_cases = {
        20: None,
        21: "404 - 500",
        22: f"{generate_text(rng, 50)}\n{FOOTER}",
        23: f"{generate_text(rng, 20_000)}\n{FOOTER}!",
        24: clean_rows[0][1],
        25: f"{clean_rows[2][1]} and three more",
        26: f"{generate_text(rng, 50)} {QUESTION}",
        None: generate_text(rng, 50),
    }
    rows = [
        *clean_rows,
        clean_rows[4],
        *((doc_id, text, None, None) for doc_id, text in edge_cases.items()),
    ]
    colliding_columns = dict.fromkeys(
        ["score", "row", "n_removed", "turn", "spans", "a.b"], lit("own")
    )
    docs = make_documents_df(spark, rows).withColumns(colliding_columns)

    expected_ids = collect_by_doc_id(docs, "doc_id")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [(20, 21), (24,), (4, 25), (26,)], strict=True
    ):
        input_docs = docs
        docs = store(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            collect_by_doc_id(docs, "doc_id") == expected_ids
            and docs.dtypes == input_docs.dtypes
        )
        assert set(collect_by_doc_id(docs, *colliding_columns)) == {
            ("own",) * len(colliding_columns)
        }

    assert collect_by_doc_id(docs.filter(col("text").contains(FOOTER)), "doc_id") == [
        22
    ]
    assert docs.filter("n_chars <> length(text)").isEmpty()
    mixed_rows = collect_by_doc_id(
        mix_stage(spark, docs, folder).filter("source = 'a'"), "doc_id", "copy"
    )
    assert sorted(mixed_rows) == [
        (doc_id, copy) for doc_id in range(0, 20, 2) for copy in (1, 2)
    ]


def test_empty_corpus_produces_empty_mix(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.isEmpty() and {"doc_id", "text", "copy"} < set(mixed_df.columns)
