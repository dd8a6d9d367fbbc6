"""Filter and verify candidate pairs within one tile (a pair of blocks) of the Jaccard join."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import counts_to_offsets, offsets_to_group_ids
from tripmart.llm.shingles import prefix_length

SUFFIX_PARTITIONS = 8


def span(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a minimal edge list that preserves the tile's connected components."""
    components = span_and_count(tile, threshold)
    set_ids = components["first"].to_numpy()
    roots = components["root"].to_numpy()
    return pa.table({"child": set_ids, "parent": roots}).filter(set_ids != roots)


def count_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set, count the documents represented by the sets it matches."""
    return span_and_count(tile, threshold).drop_columns("root")


def span_and_count(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's ``root`` (lowest ID in its tile component) and ``links`` count."""
    set_ids = tile["first"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    roots = set_ids.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, matched_rows, _ in _find_similar_pairs(tile, threshold):
        roots_to_merge = np.append(roots[matched_rows], roots[row])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        link_counts[row] += doc_counts[matched_rows].sum()
        link_counts[matched_rows] += doc_counts[row]
    return pa.table({"first": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def list_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matching pair and its Jaccard similarity, with the smaller ID as ``left_id``."""
    set_ids = tile["first"].to_numpy()
    sizes = tile["size"].to_numpy()
    matches = [
        np.broadcast_arrays(*match) for match in _find_similar_pairs(tile, threshold)
    ]
    rows, matched_rows, overlaps = np.concatenate(
        [np.zeros((3, 0), np.int64), *matches], axis=1
    )
    return pa.table(
        {
            "left_id": np.minimum(set_ids[rows], set_ids[matched_rows]),
            "right_id": np.maximum(set_ids[rows], set_ids[matched_rows]),
            "similarity": overlaps / (sizes[rows] + sizes[matched_rows] - overlaps),
        }
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Probe with the tile's smaller side, yielding (row, matched rows, intersection sizes)."""
    sizes = tile["size"].to_numpy()
    block_ids = tile["block"].to_numpy()
    shared = [np.frombuffer(packed, np.int64) for packed in tile["shared"].to_pylist()]
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    probe_rows, build_rows = sorted(
        (np.flatnonzero(block_ids == side) for side in (low, high)), key=len
    )
    block = _SetBlock(sizes[build_rows], [shared[row] for row in build_rows], threshold)
    for position, row in enumerate(probe_rows):
        num_candidates = position if low == high else len(build_rows)
        match_indices, overlaps = block.matches(
            int(sizes[row]), shared[row], num_candidates
        )
        if len(match_indices):
            yield row, build_rows[match_indices], overlaps


class _SetBlock:
    """An index of sets, each represented by its size and its ``shared`` elements, rarest first.

    Omitted elements never match another set and sort before the shared elements.
    """

    def __init__(
        self, sizes: np.ndarray, shared: list[np.ndarray], threshold: Fraction
    ):
        self.sizes, self.threshold = sizes, threshold
        offsets = counts_to_offsets([len(elements) for elements in shared])
        set_indices = offsets_to_group_ids(offsets)
        self.elements, ranks = np.unique(np.concatenate(shared), return_inverse=True)
        # The extra last row is a sentinel for elements that are not in the block.
        self.holds = np.zeros((len(self.elements) + 1, len(sizes)), bool)
        self.holds[ranks, set_indices] = True
        self.sorted_entries = set_indices * len(self.holds) + ranks
        self.ends = offsets[1:]

    def matches(
        self, size: int, shared: np.ndarray, num_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of similar sets among the first ``num_candidates``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        ranks = np.searchsorted(self.elements, shared)
        rows = np.where(self.elements.take(ranks, mode="clip") == shared, ranks, -1)
        min_overlap = -(-numerator * (size + self.sizes) // (numerator + denominator))

        # Length filter: the required overlap cannot exceed the size of the smaller set.
        candidates = np.flatnonzero(
            (np.minimum(size, self.sizes) >= min_overlap)[:num_candidates]
        )

        # Prefix filter: the first common element must be in the prefix.
        shared_prefix_length = prefix_length(size, self.threshold) - (
            size - len(shared)
        )
        prefix_hits = self.holds[rows[:shared_prefix_length]][:, candidates]
        mask = prefix_hits.any(axis=0)
        candidates = candidates[mask]
        first_match = prefix_hits.argmax(axis=0)[mask]
        if not len(candidates):
            return candidates, candidates

        # Positional filter: both sets need enough elements from the first common element onward.
        probe_remaining = len(shared) - first_match
        candidate_remaining = self._count_from(candidates, ranks[first_match])
        mask = (
            np.minimum(probe_remaining, candidate_remaining) >= min_overlap[candidates]
        )
        candidates = candidates[mask]
        first_match = first_match[mask]

        # Suffix filter: split at the same pivots; the shorter side bounds each partition's overlap.
        uniform_pivots = np.arange(SUFFIX_PARTITIONS) * len(shared) // SUFFIX_PARTITIONS
        pivots = np.maximum(first_match[:, None], uniform_pivots)
        probe_counts = np.diff(pivots, append=len(shared))
        candidate_counts = -np.diff(
            self._count_from(candidates[:, None], ranks[pivots]), append=0
        )
        candidates = candidates[
            np.minimum(probe_counts, candidate_counts).sum(axis=1)
            >= min_overlap[candidates]
        ]

        overlaps = self.holds[rows].take(candidates, axis=1).sum(axis=0, dtype=np.int32)
        mask = overlaps >= min_overlap[candidates]
        return candidates[mask], overlaps[mask]

    def _count_from(self, set_indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count the elements of each set whose rank is at least the given rank."""
        search_keys = set_indices * len(self.holds) + ranks
        return self.ends[set_indices] - np.searchsorted(
            self.sorted_entries, search_keys
        )
