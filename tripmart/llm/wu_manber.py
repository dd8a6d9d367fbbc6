"""Wu-Manber multi-pattern matching over sequences of word ids."""

import numpy as np

from tripmart.llm.arrays import hash_windows

# Words per scan lane. Each lane has a cursor, and all cursors advance in one vectorized step.
LANE_WORDS = 128
SLOTS_PER_PATTERN = 16


class WuManber:
    """Shift and hash tables for distinct, equal-length patterns given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self.patterns = patterns
        self.block = min(3, (self.length + 1) // 2)
        self.slot_bits = (SLOTS_PER_PATTERN * n_patterns).bit_length()
        words = patterns.ravel()
        starts = np.arange(n_patterns) * self.length

        # Shift table: how far a window ending in a given block can advance without missing a match.
        max_offset = self.length - self.block
        self.shifts = np.full(
            1 << self.slot_bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self.shifts[self._slots(words, starts + offset)] = max_offset - offset

        buckets = self._buckets(words, starts)
        self.members = np.argsort(buckets).astype(np.int32)
        self.buckets = buckets[self.members]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self._scan(words)
        buckets = self._buckets(words, starts)
        cursors = np.searchsorted(self.buckets, buckets)
        bucket_ends = np.searchsorted(self.buckets, buckets, "right")

        matches = np.full(len(starts), -1)
        active_rows = np.flatnonzero(cursors < bucket_ends)
        while len(active_rows):
            pattern_ids = self.members[cursors[active_rows]]
            windows = words[starts[active_rows, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[pattern_ids]).all(axis=1)
            matches[active_rows[is_match]] = pattern_ids[is_match]
            cursors[active_rows] += 1
            active_rows = active_rows[
                ~is_match & (cursors[active_rows] < bucket_ends[active_rows])
            ]
        return starts[matches >= 0], matches[matches >= 0]

    def _scan(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot skip."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        ends = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = hash_windows(words, starts, self.block)
        return (hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def _buckets(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine each window's suffix hash with its prefix hash to separate common suffixes."""
        suffixes = self._slots(words, starts + self.length - self.block)
        return suffixes << self.slot_bits | self._slots(words, starts)
