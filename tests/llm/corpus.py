"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.literals import literal_table

TEXT_COLUMNS = {"doc_id": "bigint", "text": "string"}
DOCUMENT_COLUMNS = {
    **TEXT_COLUMNS,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "north": ("sk", "jø", "ren", "vik", "hal", "dr", "å", "en"),
    "south": ("la", "mi", "ñe", "ros", "ta", "que", "í", "en"),
    "east": ("ко", "ва", "ни", "сть", "ро", "же", "ль", "да"),
}


def words(rng: random.Random, word_count: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(word_count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "north") -> str:
    return " ".join(words(rng, word_count, lang))


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return literal_table(spark, TEXT_COLUMNS, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, deriving ``n_chars``."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return literal_table(spark, DOCUMENT_COLUMNS, rows_with_length)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    sorted_rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    values = [tuple(row[name] for name in columns) for row in sorted_rows]
    return [value[0] for value in values] if len(columns) == 1 else values
