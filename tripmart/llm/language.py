"""Identify languages by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the distinct n-grams of one to four bytes shared by two lowercased texts,
normalized so that self-similarity is 1. The regression is restricted to the span of a few landmark
texts (Nystroem approximation), so model size depends on the landmarks rather than the corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from tripmart.llm.arrays import distinct
from tripmart.llm.frames import store, with_struct_fields
from tripmart.llm.tasks import map_text_batches
from tripmart.operators.joins import broadcast_if_small

UNDETERMINED = "und"
TEXTS_PER_MATMUL = 32
# Preferred landmark length in bytes: long enough to cover many n-grams without bloating the model.
LANDMARK_BYTES = (500, 4000)
# Quantile of the held-out scores that represents a low-confidence text in a known language.
LOW_MARGIN_QUANTILE = 0.01
# Below this length, even a clean text has too few n-grams to reach its language's typical score.
SHORT_TEXT_BYTES = 100

# N-grams are packed into four bytes and right-padded with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


class SpectrumKernel:
    """Blended-spectrum kernel between input texts and a fixed set of landmarks."""

    def __init__(self, landmarks: pa.Array):
        landmark_ngrams = list(_iter_distinct_ngrams(landmarks))
        self.grams = distinct(np.concatenate([_PADDING_MASKS[:0], *landmark_ngrams]))
        self.holds = np.zeros((len(self.grams), len(landmark_ngrams)), bool)
        for landmark_idx, ngrams in enumerate(landmark_ngrams):
            self.holds[np.searchsorted(self.grams, ngrams), landmark_idx] = True
        self.scales = 1 / np.sqrt(self.holds.sum(axis=0))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return _presence_product(texts, self.grams, self.holds) * self.scales

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so scoring is one matrix product."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for ngram_mask, scale, row in zip(
            self.holds.T, self.scales, coefficients, strict=True
        ):
            weights[ngram_mask] += scale * row
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over byte n-grams.

    ``weights`` has one row per n-gram in the sorted ``grams`` and one column per language.
    ``weak_lead`` is the margin over chance of a low-confidence held-out text in a known language.
    """

    languages: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray
    weak_lead: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        outputs = _presence_product(texts, self.grams, self.weights) + 1 / len(
            self.languages
        )
        # Round off floating-point noise: summation order depends on the other texts in the batch.
        outputs = outputs.round(6)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        label_indices = np.where(
            has_letter, outputs.argmax(axis=1), len(self.languages)
        )
        scores = np.where(has_letter, outputs.max(axis=1).clip(0, 1), 0)
        return pa.array([*self.languages, UNDETERMINED]).take(label_indices), scores


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 6000,
    landmarks: int = 192,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a one-vs-rest regression for each language from the ``text`` and ``lang`` columns.

    Training uses at most ``max_examples`` distinct, untruncated texts, sampled by hash with an
    equal quota per language. Rows with no language or no letters are ignored, and duplicates count
    once. If no valid rows remain, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    examples = store(_balanced_sample(labelled_docs, max_examples))
    is_size_outlier = ~octet_length("text").between(*LANDMARK_BYTES)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(is_size_outlier, "draw")
    )
    landmark_docs = (
        examples.withColumn("turn", rank).orderBy("turn", "lang").limit(landmarks)
    )
    landmark_texts = landmark_docs.toArrow()["text"].combine_chunks()
    kernel = SpectrumKernel(landmark_texts)
    if not len(landmark_texts):
        return LanguageModel((), kernel.grams, np.zeros((0, 0)))

    kernel_row = map_text_batches(
        spark, "row array<double>", lambda texts: [list(kernel(texts))]
    )["row"]
    features = examples.select("lang", "draw", kernel_row.alias("row"))
    train_table = features.orderBy("draw", "lang").limit(max_examples).toArrow()
    similarities = (
        pc.list_flatten(train_table["row"]).to_numpy().reshape(len(train_table), -1)
    )
    languages, labels = np.unique(train_table["lang"].to_numpy(), return_inverse=True)
    targets = (labels[:, None] == np.arange(len(languages))) - 1 / len(languages)

    normal_matrix = similarities.T @ similarities + ridge * kernel(landmark_texts)
    coefficients = np.linalg.lstsq(normal_matrix, similarities.T @ targets, rcond=None)[
        0
    ]
    weights = kernel.gram_weights(coefficients)

    # Use the leverages to compute leave-one-out predictions without refitting.
    leverages = (similarities @ np.linalg.pinv(normal_matrix) * similarities).sum(
        axis=1, keepdims=True
    )
    loo_predictions = (similarities @ coefficients - leverages * targets) / (
        1 - leverages
    )
    low_margin = float(np.quantile(loo_predictions.max(axis=1), LOW_MARGIN_QUANTILE))
    return LanguageModel(languages.tolist(), kernel.grams, weights, low_margin)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed on the full ``text``.

    The score is the top language's regression output. It approaches chance (1 / number of
    languages) for mixed-language texts, very short texts and unknown scripts. Ties go to the
    language that sorts first by name.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Duplicate rows are scored independently.
    Empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs, map_text_batches(docs.sparkSession, schema, model.predict)
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.05
) -> DataFrame:
    """Keep rows that score closer to a low-confidence text in a known language than to chance.

    Rows are returned unchanged. Below `SHORT_TEXT_BYTES`, the required margin over chance scales
    with the square root of the text length, as the kernel does, but is at least ``min_margin``.
    Languages closely related to a known one can still pass, as can a few words in any language.

    Null texts and texts with no letters are always dropped. A model with no languages keeps all
    other rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    length_factor = sqrt(least(octet_length("text") / SHORT_TEXT_BYTES, lit(1.0)))
    margin = greatest(length_factor * model.weak_lead / 2, lit(min_margin))
    threshold = least(margin + 1 / len(model.languages), lit(1.0))
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        identify_language(packed, model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _balanced_sample(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct examples, stratified by language.

    Each example gets a hash-based sort key, ``draw``, between 0 and 1.
    """
    valid_docs = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = store(
        valid_docs.groupBy("lang").agg(count_distinct(xxhash64("text")).alias("texts"))
    )
    num_languages = counts.count()
    fraction = least(
        lit(1.0), max(1, sample_size / max(1, num_languages)) / col("texts")
    )
    uniform = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    joined = valid_docs.join(broadcast_if_small(counts, num_languages), "lang")
    return (
        joined.select("lang", "text", (uniform / fraction).alias("draw"))
        .filter("draw < 1")
        .distinct()
    )


def _iter_distinct_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted distinct n-grams of each text."""
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist():
        four_grams = np.ndarray(len(text), ">u4", text + b"\xff" * 4, strides=1).astype(
            np.uint32
        )
        yield distinct(distinct(four_grams) | _PADDING_MASKS[:, None])


def _presence_product(
    texts: pa.Array, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply each text's L2-normalized n-gram presence vector by ``matrix``.

    ``matrix`` has one row per n-gram in ``vocabulary``.
    """
    result = np.zeros((len(texts), matrix.shape[1]))
    vocab_to_column = np.zeros(len(vocabulary), np.int64)
    for start in range(0, len(texts), TEXTS_PER_MATMUL):
        batch = slice(start, start + TEXTS_PER_MATMUL)
        is_used = np.zeros(len(vocabulary), bool)
        matched_indices, ngram_counts = [], []
        for ngrams in _iter_distinct_ngrams(texts[batch]):
            indices = np.searchsorted(vocabulary[:-1], ngrams)
            matched_indices.append(indices[vocabulary[indices] == ngrams])
            ngram_counts.append(max(1, len(ngrams)))
            is_used[matched_indices[-1]] = True

        # Only the n-grams that occur in this batch become columns.
        used_indices = np.flatnonzero(is_used)
        vocab_to_column[used_indices] = np.arange(len(used_indices))
        presence = np.zeros((len(matched_indices), len(used_indices)))
        for row, indices in zip(presence, matched_indices, strict=True):
            row[vocab_to_column[indices]] = 1
        result[batch] = (
            presence
            @ matrix.take(used_indices, axis=0)
            / np.sqrt(ngram_counts)[:, None]
        )
    return result
