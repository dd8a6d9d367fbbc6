"""Build word shingle sets, ordered rarest first using exact document frequencies.

A corpus has about as many shingles as words, so shuffling one row per shingle is too expensive.
Instead, each document batch sends its distinct shingles to the counting tasks as packed arrays, one
per slice of the hash space, and receives a one-byte rarity (frequency bucket) per shingle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.arrays import (
    HASH_MULTIPLIER,
    WHITESPACE,
    split_bytes,
    distinct,
    flatten_bytes,
    hash_windows,
    counts_to_offsets,
    split_words,
)

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size when sizing batches.
ROW_BYTES = 64

_SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("fingerprint", pa.binary()),
        ("home", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
        ("shared", pa.binary()),
    ]
)


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length within which sets that meet the threshold must share an element."""
    return size - math.ceil(size * threshold) + 1


def build_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per document with the ``size`` and ``fingerprint`` of its shingle set.

    Each shingle is encoded as an integer, its rarity followed by 56 hash bits, so an ascending sort
    puts the rarest first. Shingles unique to the document sort first and are omitted. The rest are
    packed into ``shared``, and those within the prefix are also listed in ``prefix``. ``home`` is a
    MinHash that near-duplicates tend to share. These three columns are null if the prefix contains
    only shingles unique to the document, since no other document can then meet the threshold.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    doc_bytes = zeroifnull(octet_length("text")).cast("bigint") + ROW_BYTES
    num_batches = math.ceil((texts.agg(F.sum(doc_bytes)).first()[0] or 1) / batch_bytes)
    batched = texts.withColumn("batch", pmod(xxhash64("doc_id", "text"), num_batches))
    shingler = _Shingler(shingle_size, threshold, slices=num_batches)

    shingle_counts = batched.groupBy("batch").applyInArrow(
        lambda batch: shingler.ask(batch),
        "asker bigint, slice bigint, shingles binary, counts binary",
    )
    shingle_rarities = shingle_counts.groupBy("slice").applyInArrow(
        _compute_shingle_rarity, "asker bigint, slice bigint, rarities binary"
    )
    cogrouped = batched.groupBy("batch").cogroup(shingle_rarities.groupBy("asker"))
    return cogrouped.applyInArrow(
        lambda batch, rarities: shingler.order(batch, rarities),
        from_arrow_schema(_SHINGLE_SET_SCHEMA),
    )


@dataclass(frozen=True)
class _Shingler:
    words: int
    threshold: Fraction
    slices: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, WHITESPACE)
        dict_encoded = words.values.dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        hashes = hashes[dict_encoded.indices.to_numpy()]
        window_hashes = hash_windows(
            hashes, np.arange(len(hashes) - self.words + 1), self.words
        )

        def get_shingles(start: int, stop: int) -> np.ndarray:
            if stop - start >= self.words:
                return distinct(window_hashes[start : stop - self.words + 1])
            return hash_windows(hashes, np.arange(start, stop)[:1], stop - start)

        return list(map(get_shingles, words.offsets[:-1], words.offsets[1:]))

    def ask(self, docs: pa.Table) -> pa.Table:
        """Return the batch's distinct shingles and their document counts, packed by hash slice."""
        hashes, counts = np.unique(
            np.concatenate(self.sets(docs["text"])), return_counts=True
        )
        # Partition by the high 32 bits and send the low 32. A collision can only inflate a count.
        slice_ids = ((hashes >> 32) * self.slices >> 32).view(np.int64)
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        offsets = np.append(slice_starts, len(hashes))
        counts = np.minimum(counts, 255).astype(np.uint8)
        return pa.table(
            {
                "asker": pa.repeat(docs["batch"][0], len(slice_starts)),
                "slice": slice_ids[slice_starts],
                "shingles": split_bytes(hashes.astype(np.uint32), 4 * offsets).cast(
                    pa.binary()
                ),
                "counts": split_bytes(counts, offsets).cast(pa.binary()),
            }
        )

    def order(self, docs: pa.Table, shingle_rarities: pa.Table) -> pa.Table:
        """Recompute the batch's shingle sets and sort each by corpus-wide rarity."""
        shingle_sets = self.sets(docs["text"])
        hashes = np.concatenate(shingle_sets)
        rarities, _ = flatten_bytes(shingle_rarities.sort_by("slice")["rarities"])
        _, inverse_indices = np.unique(hashes, return_inverse=True)
        sort_keys = rarities[inverse_indices].astype(np.int64) << 56 | (
            hashes >> 8
        ).view(np.int64)
        keys_by_doc = np.split(
            sort_keys,
            counts_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1],
        )
        rows = [self._describe(np.sort(keys)) for keys in keys_by_doc]
        return pa.table(
            [docs["doc_id"], *map(list, zip(*rows, strict=True))],
            schema=_SHINGLE_SET_SCHEMA,
        )

    def _describe(self, sorted_keys: np.ndarray) -> tuple:
        size = len(sorted_keys)
        fingerprint = xxhash.xxh3_128_digest(sorted_keys)
        shared_start = np.searchsorted(sorted_keys, 1 << 56)
        prefix_end = min(size, prefix_length(size, self.threshold))
        if shared_start >= prefix_end:
            return size, fingerprint, None, None, None
        # Exclude both rare shingles introduced by edits and very common shingles from the MinHash.
        min_hash = (
            sorted_keys[prefix_end - 1 : max(prefix_end, size // 2)].view(np.uint64)
            * HASH_MULTIPLIER
        ).min()
        return (
            size,
            fingerprint,
            min_hash.view(np.int64),
            sorted_keys[shared_start:prefix_end],
            sorted_keys[shared_start:].tobytes(),
        )


def _compute_shingle_rarity(questions: pa.Table) -> pa.Table:
    """Sum a slice's counts per shingle and return each rarity as ``ceil(2 * log2(count))``."""
    shingles, _ = flatten_bytes(questions["shingles"])
    counts, offsets = flatten_bytes(questions["counts"])
    _, inverse_indices = np.unique(shingles.view(np.uint32), return_inverse=True)
    rarities = np.ceil(2 * np.log2(np.bincount(inverse_indices, counts))).astype(
        np.uint8
    )
    packed = split_bytes(rarities[inverse_indices], offsets).cast(pa.binary())
    return questions.select(["asker", "slice"]).append_column("rarities", packed)
