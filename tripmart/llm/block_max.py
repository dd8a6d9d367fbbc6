"""Exact top-k inner product search over sparse vectors, using a block-max inverted index."""

from typing import NamedTuple

import numpy as np

from tripmart.llm.arrays import batch_by_size, expand_ranges, offsets_to_group_ids

BLOCK_ROWS = 128
# Each step reads up to one block of postings per query term, so batches are capped by term count.
TERMS_PER_PASS = 8192
MIN_TERMS_PER_QUERY = 16


class SparseRows(NamedTuple):
    """CSR vectors with positive term ``weights``; row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits postings into row blocks and stores each block's max weight."""

    def __init__(
        self, vectors: SparseRows, num_terms: int, block_rows: int = BLOCK_ROWS
    ):
        self.block_rows = block_rows
        self.blocks = (len(vectors.offsets) - 1) // block_rows + 1
        block_ids, row_in_block = np.divmod(
            offsets_to_group_ids(vectors.offsets), block_rows
        )
        list_ids = vectors.terms.astype(np.int64) * self.blocks + block_ids
        order = np.argsort(list_ids, kind="stable")
        self.starts = np.searchsorted(
            list_ids[order], np.arange(num_terms * self.blocks + 1)
        )
        self.rows = row_in_block[order].astype(np.int32)
        self.weights = vectors.weights[order]
        self.maxima = np.zeros((num_terms, self.blocks))
        np.maximum.at(self.maxima, (vectors.terms, block_ids), vectors.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores per query, ordered by descending score, then row.

        Rows with no term in common with the query are excluded. Results are padded with row -1 and
        score 0.
        """
        num_queries = len(queries.offsets) - 1
        rows = np.full((num_queries, k), -1)
        scores = np.zeros((num_queries, k))
        sizes = np.diff(queries.offsets)
        query_ids = np.flatnonzero(sizes)
        for batch in batch_by_size(
            sizes[query_ids].clip(MIN_TERMS_PER_QUERY), TERMS_PER_PASS
        ):
            self._search(queries, query_ids[batch], rows, scores)
        return rows, scores

    def _search(
        self,
        queries: SparseRows,
        query_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Scan each query's blocks by descending upper bound until none can improve its top k."""
        query_idx, term_idx = expand_ranges(
            queries.offsets[query_ids], queries.offsets[query_ids + 1]
        )
        dense_queries = np.zeros((len(query_ids), len(self.maxima)))
        dense_queries[query_idx, queries.terms[term_idx]] = queries.weights[term_idx]
        # Bounds and scores are summed in different orders, so pad the bounds for rounding error.
        upper_bounds = dense_queries @ self.maxima * (1 + 1e-9)

        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[np.arange(len(query_ids)), block_ids]
            can_improve = upper_bound > scores[query_ids, -1]
            if not can_improve.any():
                break
            active = query_ids[can_improve]
            block_ids = block_ids[can_improve]
            block_scores = self._score_blocks(queries, active, block_ids)
            _merge_top_k(
                rows, scores, active, block_ids * self.block_rows, block_scores
            )

    def _score_blocks(
        self, queries: SparseRows, active: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Score each active query against every row of its corresponding block."""
        query_idx, term_idx = expand_ranges(
            queries.offsets[active], queries.offsets[active + 1]
        )
        list_ids = (
            queries.terms[term_idx].astype(np.int64) * self.blocks
            + block_ids[query_idx]
        )
        list_idx, postings = expand_ranges(
            self.starts[list_ids], self.starts[list_ids + 1]
        )
        bins = query_idx[list_idx] * self.block_rows + self.rows[postings]
        products = queries.weights[term_idx[list_idx]] * self.weights[postings]
        return np.bincount(bins, products, len(active) * self.block_rows).reshape(
            len(active), -1
        )


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    active: np.ndarray,
    starts: np.ndarray,
    block_scores: np.ndarray,
) -> None:
    """Merge ``block_scores`` into the top k in place; ``starts`` holds each block's first row."""
    k = rows.shape[1]
    query_idx, row_in_block = np.nonzero(
        (block_scores > 0) & (block_scores >= scores[active, -1:])
    )
    all_rows = np.concatenate((rows[active].ravel(), starts[query_idx] + row_in_block))
    all_scores = np.concatenate(
        (scores[active].ravel(), block_scores[query_idx, row_in_block])
    )
    query_idx = np.concatenate((np.repeat(np.arange(len(active)), k), query_idx))
    order = np.lexsort((all_rows, -all_scores, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], np.arange(len(active)))[:, None]
        + np.arange(k)
    ]
    rows[active], scores[active] = all_rows[top_k], all_scores[top_k]
