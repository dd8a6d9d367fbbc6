"""Predefined corpus jobs over ``documents``, ``embeddings``, ``benchmark`` and ``labels``."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tripmart.llm.contamination import find_contamination
from tripmart.llm.jaccard import jaccard_join
from tripmart.llm.language import identify_language, train_language_model
from tripmart.llm.lines import dedup_lines
from tripmart.llm.mixing import cyclic_weights, plan_mix
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.secret_scan import BASE_RULES, scan_secrets
from tripmart.llm.tokens import count_tokens
from tripmart.llm.top_k import quantize, top_k
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model
from tripmart.session import estimated_bytes, tune_shuffle_partitions
from tripmart.sources.inputs import Inputs

log = logging.getLogger(__name__)

# Spark redacts a config value in its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.tripmart.pseudonyms.secret"
DEMO_SECRET = "for trials only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and scale up the session's shuffle partitions to match its size."""
    docs = Inputs(spark, data_dir).table("documents")
    tune_shuffle_partitions(spark, estimated_bytes(docs))
    return docs


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document, using the secret set under `PSEUDONYM_SECRET_CONF`."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    pseudonymized = pseudonymize(read_documents(spark, data_dir), secret)
    return pseudonymized.select("doc_id", "text", "n_replaced", "spans")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors for every 50th embedding, by 8-bit inner product."""
    embeddings = Inputs(spark, data_dir).table("embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and its number of near-duplicate links.

    Documents are linked at a Jaccard similarity threshold of 0.9 over three-word shingles.
    """
    similarity_join = jaccard_join(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )
    return similarity_join.classes_with_link_counts()


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the ``max_tokens`` context limit."""
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    is_over_limit = col("n_tokens") > max_tokens
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched items."""
    benchmark = Inputs(spark, data_dir).table("benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from four of five folds."""
    docs = read_documents(spark, data_dir)
    labels = Inputs(spark, data_dir).table("labels")
    model = train_toxicity_model(docs, labels.filter(~_in_fold(0, of=5)))
    return score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line in the corpus."""
    deduplicated = dedup_lines(read_documents(spark, data_dir), edits=2)
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with at most two copies of each document.

    Sources are assigned the weights 5, 2 and 1 round-robin.
    """
    return plan_mix(docs, cyclic_weights(5, 2, 1), share=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `standard_mix`."""
    return standard_mix(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, with ``source`` as the owner and ``doc_id`` as the repository."""
    scanned = scan_secrets(
        read_documents(spark, data_dir), owner="source", repository="doc_id"
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``; null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
