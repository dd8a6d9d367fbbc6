"""Whole-batch operations on Arrow and numpy arrays, for use inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd integer nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """The words of a batch in one array; text ``i`` has those from ``offsets[i]`` to the next."""

    values: pa.Array
    offsets: np.ndarray

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Where each word stands in the vocabulary, or -1."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy()


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """The runs of bytes between ASCII separators, with A-Z in lower case; null has none."""
    data, bounds = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    is_word = np.frombuffer(
        lowered.translate(build_byte_mask_table(separators, inside=False)), bool
    )
    opens = np.append(is_word, False)
    opens[1:] &= ~is_word
    first_bytes = bounds[bounds < len(data)]
    opens[first_bytes] = is_word[first_bytes]

    letters = lowered.translate(None, separators)
    cuts = np.append(np.flatnonzero(opens[:-1][is_word]), len(letters))
    return WordBatch(
        split_bytes(letters, cuts), np.searchsorted(np.flatnonzero(opens), bounds)
    )


def build_byte_mask_table(members: bytes, inside: bool = True) -> bytes:
    """A table for `bytes.translate` that gives 1 for the bytes inside, or outside, a set."""
    return bytes((code in members) == inside for code in range(256))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets that bound them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: bytes | np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The binary values between neighbouring byte offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(cuts, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to the limit at most; a larger item is alone."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups of these sizes."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The group of each item, for groups with these bounds."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in every half-open range: which range it is from, and the number."""
    offsets = counts_to_offsets(stops - starts)
    owners = offsets_to_group_ids(offsets)
    return owners, np.arange(offsets[-1]) + (starts - offsets[:-1])[owners]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers a plain sort is far faster than `np.unique`."""
    ordered = np.sort(values, axis=None)
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return ordered[is_new]


def build_group_lists(owners: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """One list for each of ``count`` owners, from values that are sorted by their owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` integers from each start on; its high bits are the best."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += values[step:][starts].astype(np.uint64, copy=False)
        hashes *= HASH_MULTIPLIER
    return hashes
