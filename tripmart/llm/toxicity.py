"""Score toxicity with k-nearest-neighbour voting over labelled examples, using TF-IDF cosine.

Toxicity usually comes from a few words, which barely affect cosine similarity over a full
vocabulary. The vectors therefore use only discriminative terms selected from the labels, and the
neighbour search is exact. Cosine similarity ignores what share of a text those terms make up, so
term density is an additional calibration feature.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode_outer,
    log,
    xxhash64,
    zeroifnull,
)

from tripmart.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    distinct,
    build_group_lists,
    counts_to_offsets,
    offsets_to_group_ids,
    split_words,
)
from tripmart.llm.block_max import BlockMaxIndex, SparseRows
from tripmart.llm.frames import store, with_struct_fields
from tripmart.llm.tasks import map_text_batches
from tripmart.operators.joins import broadcast_if_small, union_all

# Minimum ratio of a term's rate in toxic examples to its rate in clean examples.
MIN_LIFT = 4
# Longer words also emit a prefix stem of this length, so rare word forms share statistics.
STEM_LENGTH = 5

_EVIDENCE_TYPE = "array<struct<doc_id: bigint, similarity: double, toxic: int>>"


@dataclass(frozen=True)
class TfIdf:
    """Vectorizer producing L2-normalized ``(1 + log count) * idf`` vectors over a vocabulary."""

    vocabulary: pa.Array
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the vectors and their densities (term weight relative to word count, 0 to 1)."""
        tokens, text_ids, word_counts = _extract_terms(texts)
        term_ids = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy()
        base = len(self.vocabulary) + 1
        known = term_ids >= 0
        pair_keys, counts = np.unique(
            text_ids[known] * base + term_ids[known], return_counts=True
        )
        rows, term_ids = np.divmod(pair_keys, base)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        squared_norms = np.bincount(rows, weights**2, len(texts))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        vectors = SparseRows(offsets, term_ids, weights / np.sqrt(squared_norms)[rows])
        return vectors, np.sqrt(squared_norms / (squared_norms + word_counts + 1))

    def of(self, docs: DataFrame) -> DataFrame:
        """Add ``terms``, ``weights`` and ``density`` columns for each text."""

        def vectorize_batch(texts: pa.Array) -> list:
            (offsets, *entries), densities = self(texts)
            bounds = offsets.astype(np.int32)
            return [
                *(pa.ListArray.from_arrays(bounds, values) for values in entries),
                densities,
            ]

        schema = "terms array<bigint>, weights array<double>, density double"
        return with_struct_fields(
            docs, map_text_batches(docs.sparkSession, schema, vectorize_batch)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with logistic calibration of votes to probabilities."""

    vectorize: TfIdf
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def votes(
        self, rows: np.ndarray, similarities: np.ndarray, densities: np.ndarray
    ) -> np.ndarray:
        """Build the calibration features: intercept, raw and density-scaled toxic and clean votes.

        Each neighbour's vote is weighted by its squared similarity.
        """
        weights = similarities**2 / self.neighbours
        toxic_votes = (weights * np.append(self.labels, 0)[rows]).sum(axis=1)
        clean_votes = weights.sum(axis=1) - toxic_votes
        votes = np.column_stack((toxic_votes, clean_votes))
        return np.column_stack((np.ones(len(rows)), votes, votes * densities[:, None]))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and nearest-neighbour evidence for each text."""
        vectors, densities = self.vectorize(texts)
        rows, similarities = self.index.nearest(vectors, self.neighbours)
        scores = _sigmoid(
            (self.votes(rows, similarities, densities) * self.calibration).sum(1)
        )
        found = rows >= 0
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[rows[found]],
                similarities[found],
                self.labels[rows[found]],
            ],
            ["doc_id", "similarity", "toxic"],
        )
        return scores, build_group_lists(np.nonzero(found)[0], evidence, len(texts))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_terms: int = 2000,
    neighbours: int = 9,
) -> ToxicityModel:
    """Train a model on the documents covered by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The index holds at most ``max_examples`` full texts, up to half from each class, sampled by id
    hash. Up to ``max_terms`` terms are selected from these examples, with document frequencies
    computed over all of ``docs``. The calibration is fitted on leave-one-out neighbour votes,
    reweighted to the true class distribution.

    Invalid or null labels, and labels with no matching document, are ignored. Labels are
    deduplicated by id and by text, resolving conflicts as toxic. With no labels, all scores are 0.
    """
    labelled = labels.filter(col("toxic").cast("int").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    labelled = store(
        labelled.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    class_sizes = np.array(
        labelled.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    examples = store(_sample_examples(docs, labelled, max_examples))

    vectorizer = _fit_idf(docs, _select_discriminative_terms(examples, max_terms))
    # Sorting puts examples with the same leading terms in the same block, tightening its bounds.
    table = (
        vectorizer.of(examples)
        .drop("text")
        .orderBy("terms", "doc_id")
        .limit(max_examples)
    )
    table = table.toArrow()
    vectors = SparseRows(
        counts_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")),
    )
    index = BlockMaxIndex(vectors, len(vectorizer.vocabulary))
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    model = ToxicityModel(
        vectorizer, index, ids, toxic, neighbours, np.array([-np.inf, 0, 0, 0, 0])
    )
    if not toxic.any():
        return model

    rows, similarities = index.nearest(vectors, neighbours + 1)
    non_self = np.argsort(rows == np.arange(len(rows))[:, None], axis=1, kind="stable")[
        :, :-1
    ]
    rows, similarities = (
        np.take_along_axis(arr, non_self, 1) for arr in (rows, similarities)
    )
    votes = model.votes(rows, similarities, table["density"].to_numpy())
    weights = class_sizes[toxic] / np.bincount(toxic)[toxic]
    return replace(
        model, calibration=_fit_logistic(votes, toxic, weights / weights.mean())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and supporting ``evidence`` for each full ``text``.

    The evidence lists the nearest examples by descending similarity, with their id, cosine
    similarity and label. Ties are broken by index order. A text with no vocabulary terms, including
    a null or empty one, has no evidence and gets the same score as training examples with no terms.
    Duplicate rows are each scored, and empty input gives empty output. Existing columns are
    preserved unless an output column has the same name.
    """
    schema = f"score double, evidence {_EVIDENCE_TYPE}"
    return with_struct_fields(
        docs, map_text_batches(docs.sparkSession, schema, model.predict)
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return lowercased words and stems, their source text indices, and per-text word counts."""
    words = split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    tokens = words.values.view(pa.large_string())
    text_ids = offsets_to_group_ids(words.offsets)
    is_long = pc.utf8_length(tokens).to_numpy() > STEM_LENGTH
    stems = pc.utf8_replace_slice(tokens.filter(is_long), STEM_LENGTH, 2**31, "*")
    terms = pa.concat_arrays([tokens, stems])
    return terms, np.concatenate((text_ids, text_ids[is_long])), np.diff(words.offsets)


def _sample_examples(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    sampled = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(size // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, size), "doc_id"
    )
    return texts.groupBy("text").agg(
        F.min("doc_id").cast("bigint").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most associated with the toxic label, by descending likelihood ratio.

    To correct for multiple testing, the ratio must exceed the number of candidate terms.
    """

    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        terms, text_ids, _ = _extract_terms(texts)
        encoded = terms.dictionary_encode()
        base = len(encoded.dictionary) + 1
        pair_keys = distinct(text_ids * base + encoded.indices.to_numpy())
        tokens = encoded.dictionary.take(pair_keys % base).cast(pa.string())
        return [build_group_lists(pair_keys // base, tokens, len(texts))]

    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    extracted = map_text_batches(
        examples.sparkSession, "terms array<string>", extract_distinct_terms
    )
    counts = store(
        examples.select("toxic", extracted["terms"].alias("terms"))
        .select("toxic", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("term").alias("holders"))
        .filter("holders > 1")
    )
    toxic_freq = col("in_toxic")
    doc_freq = col("holders")
    clean_freq = doc_freq - toxic_freq
    log_ratio = (
        _log_likelihood(toxic_freq, n_toxic)
        + _log_likelihood(clean_freq, n_clean)
        - _log_likelihood(doc_freq, n_toxic + n_clean)
    )
    has_min_lift = toxic_freq * n_clean >= MIN_LIFT * clean_freq * n_toxic
    significant_terms = counts.filter(
        has_min_lift & (log_ratio > math.log1p(counts.count()))
    )
    top_terms = significant_terms.orderBy(log_ratio.desc(), "term").limit(max_terms)
    return top_terms.toArrow()["term"].combine_chunks().cast(pa.large_string())


def _log_likelihood(doc_freq: Column, n_docs: int) -> Column:
    """Return the Bernoulli log-likelihood of a document frequency at its maximum-likelihood rate."""
    counts = (doc_freq, n_docs - doc_freq)
    return sum(zeroifnull(count * log(count / max(1, n_docs))) for count in counts)


def _fit_idf(docs: DataFrame, vocabulary: pa.Array) -> TfIdf:
    vectors = TfIdf(vocabulary, np.ones(len(vocabulary))).of(docs.select("text"))
    # Append a sentinel term to every document; its frequency is the total document count.
    terms = vectors.select(
        explode_outer(array_append("terms", len(vocabulary))).alias("term")
    )
    counts = terms.groupBy("term").count().toArrow()
    doc_freqs = np.ones(len(vocabulary) + 1)
    doc_freqs[counts["term"].to_numpy()] += counts["count"].to_numpy()
    return TfIdf(vocabulary, 1 + np.log(doc_freqs[-1] / doc_freqs[:-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    """Fit weighted logistic regression by Newton's method; ``ridge`` keeps coefficients finite."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + ridge * coefficients
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        coefficients -= np.linalg.solve(
            hessian + ridge * np.eye(len(gradient)), gradient
        )
    return coefficients
