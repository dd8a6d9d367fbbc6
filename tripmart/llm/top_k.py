"""Exact top-k search by inner product, with histogram selection instead of sorting.

Every query is scored against every candidate by matrix multiplication, without storing the scores.
Each pass aggregates score histograms across tasks and narrows the range containing each query's
k-th best score. Once that range is a single value, a final pass keeps the scores at or above it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.arrays import expand_ranges
from tripmart.llm.frames import store
from tripmart.llm.tasks import ManagedBroadcast
from tripmart.storage.scratch import new_scratch_path

BIN_BITS = 9
BINS = 1 << BIN_BITS
# Approximate total number of vector components and histogram bins per broadcast query block.
BLOCK_CELLS = 1 << 22
TILE_QUERIES, TILE_CANDIDATES = 256, 2048
# Squared norms below this limit keep scores and score differences from overflowing 64 bits.
MAX_SQUARED_LENGTH = 2.0**60

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. The score is the exact inner product,
    ties are broken by the smaller ID, and candidates with the query's own ID are excluded. Queries
    are broadcast in blocks of bounded size, and candidates are scanned but never shuffled.

    Rows are skipped if the ID or vector is null, the vector contains a null, or its L2 norm is at
    least 2 ** 30. Vectors with fewer dimensions are treated as zero-padded. If there are fewer than
    ``k`` candidates, all are returned. Duplicate candidates are ranked separately, and queries are
    deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = store(_filter_valid_vectors(queries))
    candidates = store(_filter_valid_vectors(candidates))
    num_queries, dim = queries.selectExpr(
        "count(*)", "zeroifnull(max(size(vector)))"
    ).first()
    max_squared_norm = (
        queries.unionByName(candidates).agg(F.max("squared_length")).first()[0] or 0
    )
    score_bits = math.ceil(max_squared_norm * (1 + 1e-9)).bit_length()

    output_path = new_scratch_path(spark, "neighbours")
    num_blocks = max(1, math.ceil(num_queries * (dim + BINS) / block_cells))
    for block_id in range(num_blocks):
        block_queries = queries.filter(
            pmod(xxhash64("vec_id", "vector"), num_blocks) == block_id
        )
        block = _Block.of(block_queries.distinct().toArrow(), dim, score_bits, k)
        while block.open_bits:
            with ManagedBroadcast(spark, block) as broadcast_block:
                block = block.narrowed(
                    _find_kth_score_bins(broadcast_block, candidates, k).toArrow()
                )
        with ManagedBroadcast(spark, block) as broadcast_block:
            _select_top_k(broadcast_block, candidates, k).write.parquet(
                f"{output_path}/block={block_id}"
            )
    return (
        spark.read.schema(_RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_path)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = col("vec_id").isNotNull() & (col("squared_length") < MAX_SQUARED_LENGTH)
    return typed.withColumn("squared_length", squared_norm).filter(is_valid)


@dataclass(frozen=True)
class _Block:
    """A block of queries whose k-th best scores lie in ``[floors, floors + 2 ** open_bits)``."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    open_bits: int
    k: int

    @classmethod
    def of(cls, queries: pa.Table, dim: int, score_bits: int, k: int) -> "_Block":
        # Matrix multiplication is much faster in float64, which is exact up to 53 bits.
        vectors = _to_matrix(
            queries["vector"], dim, np.float64 if score_bits <= 53 else np.int64
        )
        lower_bounds = np.full(len(vectors), -(1 << score_bits))
        return cls(
            queries["vec_id"].to_numpy(), vectors, lower_bounds, score_bits + 1, k
        )

    @property
    def bin_width_bits(self) -> int:
        return max(0, self.open_bits - BIN_BITS)

    def narrowed(self, selected_bins: pa.Table) -> "_Block":
        """Return a copy with the score range of each ``query`` narrowed to its selected ``bin``."""
        lower_bounds = self.floors.copy()
        lower_bounds[selected_bins["query"].to_numpy()] += (
            selected_bins["bin"].to_numpy() << self.bin_width_bits
        )
        return replace(self, floors=lower_bounds, open_bits=self.bin_width_bits)

    def tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each tile's query offset, sorted candidate IDs and scores minus ``floors``."""
        for batch in batches:
            for start in range(0, len(batch), TILE_CANDIDATES):
                tile = batch.slice(start, TILE_CANDIDATES).sort_by("vec_id")
                candidate_ids = tile["vec_id"].to_numpy()
                matrix = _to_matrix(
                    tile["vector"], self.vectors.shape[1], self.vectors.dtype
                )
                for query_offset in range(0, len(self.ids), TILE_QUERIES):
                    rows = slice(query_offset, query_offset + TILE_QUERIES)
                    margins = (self.vectors[rows] @ matrix.T).astype(np.int64)
                    margins -= self.floors[rows, None]
                    margins[self.ids[rows, None] == candidate_ids] = -1
                    yield query_offset, candidate_ids, margins

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this task's score counts by query and bin. Bin `BINS` is the overflow bin."""
        counts = np.zeros((len(self.ids), BINS + 2), np.int64)
        for query_offset, _, margins in self.tiles(batches):
            tile_counts = counts[query_offset : query_offset + len(margins)]
            bin_indices = (margins >> self.bin_width_bits).clip(-1, BINS)
            bin_indices += np.arange(len(tile_counts))[:, None] * (BINS + 2) + 1
            tile_counts += np.bincount(
                bin_indices.ravel(), minlength=tile_counts.size
            ).reshape(tile_counts.shape)

        # Prune bins with at least k higher scores in this task: they cannot hold the global k-th.
        counts = counts[:, 1:]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_indices, bins = np.nonzero((counts > 0) & (counts_above < self.k))
        yield pa.record_batch(
            {"query": query_indices, "bin": bins, "scores": counts[query_indices, bins]}
        )

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidates above the k-th best score, plus up to k lowest-ID ties per tile."""
        for query_offset, candidate_ids, margins in self.tiles(batches):
            is_tie = margins == 0
            is_top_k_tie = is_tie & (is_tie.cumsum(axis=1, dtype=np.int32) <= self.k)
            rows, columns = np.nonzero((margins > 0) | is_top_k_tie)
            query_indices = query_offset + rows
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "query_id": self.ids[query_indices],
                    "vec_id": candidate_ids[columns],
                    "score": margins[rows, columns] + self.floors[query_indices],
                }
            )


def _find_kth_score_bins(
    block: ManagedBroadcast[_Block], candidates: DataFrame, k: int
) -> DataFrame:
    """Return the ``bin`` of the k-th best score per ``query``, or the lowest if fewer than k."""
    counts = candidates.mapInArrow(
        lambda batches: block.load().histograms(batches),
        "query bigint, bin bigint, scores bigint",
    )
    bin_desc_window = Window.partitionBy("query").orderBy(desc("bin"))
    return (
        counts.groupBy("query", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bin_desc_window) - col("scores"))
        .filter(col("above") < k)
        .groupBy("query")
        .agg(F.min("bin").alias("bin"))
    )


def _select_top_k(
    block: ManagedBroadcast[_Block], candidates: DataFrame, k: int
) -> DataFrame:
    top_candidates = candidates.mapInArrow(
        lambda batches: block.load().finalists(batches),
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = top_candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array, dim: int, dtype: np.dtype) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows, columns = expand_ranges(np.zeros_like(lengths), lengths)
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix
