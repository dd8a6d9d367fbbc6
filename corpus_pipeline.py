"""Training data pipeline: language ID, line and document deduplication, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tripmart.llm.contamination import drop_contaminated
from tripmart.llm.frames import store
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.language import filter_by_language_confidence, train_language_model
from tripmart.llm.lines import dedup_lines
from tripmart.llm.mixing import explode_copies
from tripmart.llm.queries import read_documents, standard_mix
from tripmart.sources.inputs import Inputs


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``lang`` labels and drop documents that match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` excludes a row from training
    but does not cause it to be dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line.

    ``n_chars`` is recomputed for modified documents. Documents left blank by deduplication are
    dropped; those that were already null or blank are kept.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    deduped_df = dedup_lines(packed_df, edits=2).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Texts without words and rows with a null ID never match.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, keeping null and empty texts."""
    return drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per ``copy`` of each sampled document, with the mix plan columns.

    Texts without words are excluded, and the null source is ordered last when assigning weights.
    """
    return explode_copies(standard_mix(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
