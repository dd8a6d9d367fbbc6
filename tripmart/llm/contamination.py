"""Detect benchmark contamination in a corpus, to keep test data out of model training."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tripmart.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    distinct,
    expand_ranges,
    build_group_lists,
    split_words,
)
from tripmart.llm.frames import store, with_struct_fields
from tripmart.llm.tasks import map_text_batches
from tripmart.llm.wu_manber import WuManber

# The search tables are about 20 times the size of the text they index.
SHARD_BYTES = 4 << 20

_SPANS = "array<struct<start: bigint, end: bigint>>"
_FIELDS = f"n_words bigint, spans {_SPANS}, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each ``text`` with its n-gram matches in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of ``window`` words in an item is searched for; shorter items must match in full.
    Adds ``n_words``, ``spans`` (matched word ranges, end exclusive), ``n_hit`` (the number of words
    the spans cover) and ``items`` (matched item ids, as sorted strings).

    The corpus is never shuffled. The benchmark is broadcast in shards of about ``shard_bytes``, and
    each shard takes one Wu-Manber pass over the corpus; spans from different shards may overlap.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Items with a null id still match but are omitted from ``items``; duplicate ids are listed once.
    Texts are never truncated, and duplicate documents are each searched. Empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    annotated = docs.withColumns(
        {"spans": array().cast(_SPANS), "items": array().cast("array<string>")}
    )
    for shard_id, shard in enumerate(_iter_shards(benchmark, shard_bytes)):
        matches = map_text_batches(
            docs.sparkSession, _FIELDS, _ShardSearcher(shard, window).search
        )
        # Materialize between passes so that a task holds only one shard's search tables.
        annotated = with_struct_fields(
            store(annotated) if shard_id else annotated,
            struct(
                matches["n_words"].alias("n_words"),
                sort_array(array_union("spans", matches["spans"])).alias("spans"),
                sort_array(array_union("items", matches["items"])).alias("items"),
            ),
        )
    return annotated.withColumn("n_hit", _span_union_length(col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` matches and return the rest unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(packed, benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    for shard_id in range(num_shards):
        shard = items.filter(pmod(xxhash64("item_id", "text"), num_shards) == shard_id)
        yield shard.distinct().toArrow()


def _span_union_length(spans: Column) -> Column:
    """Count the positions in the union of sorted spans."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("bigint").alias("total"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["total"]


class _NgramIndex:
    """Index of the distinct benchmark n-grams of one length and the items that contain them."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, items: np.ndarray, length: int
    ):
        item_idx, starts = expand_ranges(
            offsets[items], offsets[items + 1] - length + 1
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        order = np.argsort(pattern_ids)
        self.tables = WuManber(patterns)
        self.items = items[item_idx[order]].astype(np.int32)
        self.item_offsets = np.searchsorted(
            pattern_ids[order], np.arange(len(patterns) + 1)
        )

    def quoted_items(
        self, rows: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (row, pattern) matches into (row, item) pairs."""
        base = len(self.item_offsets)
        rows, patterns = np.divmod(distinct(rows * base + patterns), base)
        pair_idx, item_idx = expand_ranges(
            self.item_offsets[patterns], self.item_offsets[patterns + 1]
        )
        return rows[pair_idx], self.items[item_idx]


class _ShardSearcher:
    """Matcher for one benchmark shard.

    Short items are indexed separately to keep the Wu-Manber shifts long.
    """

    def __init__(self, shard: pa.Table, window: int):
        words = split_words(shard["text"], ASCII_NON_ALPHANUMERIC)
        self.item_ids = shard["item_id"].combine_chunks()
        self.vocabulary = pc.unique(words.values)
        word_ids = words.positions_in(self.vocabulary)
        lengths = np.minimum(np.diff(words.offsets), window)
        self.windows = [
            _NgramIndex(
                word_ids, words.offsets, np.flatnonzero(lengths == length), length
            )
            for length in distinct(lengths[lengths > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> tuple:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        word_ids = words.positions_in(self.vocabulary)
        is_hit = np.zeros(len(word_ids), bool)
        base = len(self.item_ids) + 1
        match_keys = [np.zeros(0, np.int64)]
        for index in self.windows:
            starts, patterns = index.tables.find(word_ids)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = starts + index.tables.length <= words.offsets[rows + 1]
            is_hit[starts[within_doc, None] + np.arange(index.tables.length)] = True
            rows, items = index.quoted_items(rows[within_doc], patterns[within_doc])
            match_keys.append(rows * base + items)

        rows, items = np.divmod(distinct(np.concatenate(match_keys)), base)
        matched_ids = self.item_ids.take(items)
        has_id = matched_ids.is_valid().to_numpy(zero_copy_only=False)
        ids_by_doc = build_group_lists(
            rows[has_id], matched_ids.drop_null(), len(texts)
        )
        return (
            np.diff(words.offsets),
            _find_match_spans(is_hit, words.offsets),
            ids_by_doc,
        )


def _find_match_spans(is_hit: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive matched words in each text."""
    hits = np.flatnonzero(is_hit)
    rows = np.searchsorted(offsets, hits, "right") - 1
    # Adding the row index leaves a gap between adjacent texts, so a span never crosses them.
    run_starts = np.flatnonzero(np.diff(hits + rows, prepend=-2) > 1)
    starts = hits[run_starts] - offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(hits))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_group_lists(rows[run_starts], spans, len(offsets) - 1)
