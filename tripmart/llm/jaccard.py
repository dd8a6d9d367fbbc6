"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Identical sets are deduplicated to one representative, and representatives are partitioned into
blocks of bounded size. A join on prefix shingles (rarest first), with length and positional
filters, finds each set's candidate blocks. Each candidate pair of blocks forms a tile containing
only those sets, where the filters run pairwise and the remaining candidates are verified. A pair of
sets is compared in only one tile, so it is verified once, and a large cluster of near-duplicates is
distributed across many tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tripmart.llm import tiles
from tripmart.llm.components import connected_components
from tripmart.llm.frames import store, with_group_aggregates
from tripmart.llm.shingles import BATCH_BYTES, build_shingle_sets

BLOCK_SHINGLES = 1 << 15
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
MIN_SET_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized state of `jaccard_join`: per-document sets and candidate representatives."""

    sets: DataFrame
    representatives: DataFrame
    threshold: Fraction
    block_shingles: int

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id`` (minimum reachable id).

        Links within a known component are redundant, so not all links are computed. Every set is
        first compared with the lead blocks, which connects most of a large near-duplicate cluster.
        The remaining sets are then compared only across the components found so far.
        """
        blocked = self.representatives
        lead_postings = _build_postings(blocked).withColumn("is_open", col("is_lead"))
        components = self._connect(blocked, lead_postings)

        non_lead = blocked.filter("NOT is_lead")
        if not non_lead.isEmpty():
            with_roots = non_lead.join(
                components.toDF("first", "root"), "first", "left"
            )
            # Co-locate sets that are still unlinked, so the others are replicated to fewer tiles.
            rekeyed = with_roots.withColumn("home", xxhash64("home", isnull("root")))
            blocked = store(_assign_blocks(rekeyed, self.block_shingles))
            min_root = F.min("root").alias("main")
            postings = with_group_aggregates(
                _build_postings(blocked), ["shingle"], "first", min_root
            )
            cross_postings = postings.withColumn(
                "is_open", expr("(root = main) IS NOT TRUE")
            )
            components = self._connect(blocked, store(cross_postings), known=components)

        labels = self._firsts().join(components.toDF("first", "root"), "first", "left")
        return self.sets.join(labels, "fingerprint", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, first, doc_id) AS component_id",
        )

    def classes_with_link_counts(self) -> DataFrame:
        """Return the `classes` columns plus ``n_links``, verifying every pair in a single pass."""
        schema = "first bigint, root bigint, links bigint"
        tile_output = store(self._in_all_tiles(tiles.span_and_count, schema))
        components = connected_components(tile_output.select("first", "root")).toDF(
            "first", "root"
        )
        counts = tile_output.groupBy("first").agg(F.sum("links").alias("links"))
        labels = (
            self._firsts()
            .join(components, "first", "left")
            .join(counts, "first", "left")
        )
        return self.sets.join(labels, "fingerprint", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, first, doc_id) AS component_id",
            "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
        )

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``doc_id``, counted within tiles without emitting the pairs."""
        tile_counts = self._in_all_tiles(
            tiles.count_links, "first bigint, links bigint"
        )
        grouped = (
            self._firsts().join(tile_counts, "first", "left").groupBy("fingerprint")
        )
        counts = grouped.agg(
            expr("zeroifnull(sum(links)) + max(copies) - 1 AS n_links")
        )
        members = self.sets.join(store(counts), "fingerprint", "left")
        return members.selectExpr("doc_id", "zeroifnull(n_links) AS n_links")

    def pairs(self) -> DataFrame:
        """Return all linked representative pairs: ``left_id``, ``right_id`` and ``similarity``."""
        schema = "left_id bigint, right_id bigint, similarity double"
        return self._in_all_tiles(tiles.list_pairs, schema)

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative_id``, the minimum id with the same set."""
        members = self.sets.join(self._firsts(), "fingerprint", "left")
        return members.selectExpr(
            "doc_id", "coalesce(first, doc_id) AS representative_id"
        )

    def _firsts(self) -> DataFrame:
        return self.representatives.select("fingerprint", "first", "copies")

    def _connect(
        self, blocked: DataFrame, postings: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        edges = store(
            self._in_tiles(blocked, postings, tiles.span, "child bigint, parent bigint")
        )
        if known is None:
            return connected_components(edges)
        return (
            known if edges.isEmpty() else connected_components(edges.unionByName(known))
        )

    def _in_all_tiles(self, tile_fn: Callable[..., pa.Table], schema: str) -> DataFrame:
        postings = _build_postings(self.representatives).withColumn(
            "is_open", lit(True)
        )
        return self._in_tiles(self.representatives, postings, tile_fn, schema)

    def _in_tiles(
        self,
        blocked: DataFrame,
        postings: DataFrame,
        tile_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self.threshold
        tiled = blocked.join(
            _find_candidate_blocks(postings, threshold), ["first", "block"]
        ).selectExpr(
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            *("block", "first", "copies", "size", "shared"),
        )
        by_tile = tiled.groupBy("low", "high")
        return by_tile.applyInArrow(lambda tile: tile_fn(tile, threshold), schema)


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    batch_bytes: int = BATCH_BYTES,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each shingle is ``words`` words long;
    a shorter text yields one shingle. The threshold is inclusive and is compared as an exact
    fraction. Shingles are compared by 56 bits of their hash.

    A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Duplicate rows link to each other, and rows that share an id are in the same
    component if that id is their representative. Rows with a null id are excluded, and other
    columns are ignored. Empty input gives empty results.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sets = store(
        build_shingle_sets(docs.filter("doc_id IS NOT NULL"), words, ratio, batch_bytes)
    )
    representatives = (
        sets.filter("shared IS NOT NULL")
        .groupBy("fingerprint", "size", "home", "prefix", "shared")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .withColumn("n_shared", expr("octet_length(shared) DIV 8"))
    )
    blocked = store(_assign_blocks(representatives, block_shingles))
    return JaccardJoin(
        sets.select("doc_id", "size", "fingerprint"), blocked, ratio, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the minimum-id row of each `jaccard_join` component unchanged.

    Rows with the same id and text are reduced to one. Apart from that, all rows with a null id or
    no words are kept.
    """
    duplicates = (
        jaccard_join(docs, words, threshold).classes().filter("doc_id <> component_id")
    )
    packed = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    canonical = packed.join(store(duplicates.select("doc_id")), "doc_id", "left_anti")
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(tiebreaker)
    )
    return canonical.withColumn("turn", row_number).filter("turn = 1").select("row.*")


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a ``block`` in its ``home`` group; ``is_lead`` flags the group's first block.

    The set with the fewest unshared shingles is likely the original, so it goes in the lead block.
    """
    num_blocks = ceil(F.sum(greatest("size", lit(MIN_SET_WEIGHT))) / block_shingles)
    sort_key = expr("struct(size - n_shared, -copies, fingerprint)")
    agg_exprs = num_blocks.alias("blocks"), F.min(sort_key).alias("original")
    hash_bucket = pmod(xxhash64("fingerprint"), "blocks")
    block_idx = when(sort_key == col("original"), 0).otherwise(hash_bucket)
    return (
        with_group_aggregates(sets, ["home"], "fingerprint", *agg_exprs)
        .withColumns({"block": xxhash64("home", block_idx), "is_lead": block_idx == 0})
        .drop("blocks", "original")
    )


def _build_postings(blocked: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``; ``rest`` counts the set's shingles from it onward."""
    postings = blocked.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
    remaining = col("n_shared") - col("position")
    return postings.withColumn("rest", remaining).drop(
        "fingerprint", "home", "prefix", "shared"
    )


def _find_candidate_blocks(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``partner`` blocks that may contain a match for each set.

    Two postings are paired only if at least one has ``is_open`` set.
    """
    num, denom = threshold.as_integer_ratio()
    # Positional filter: the largest partner size that the remaining shingles can still match,
    # assuming this is the first common shingle.
    postings = postings.withColumn(
        "reach", expr(f"rest * {num + denom} DIV {num} - size")
    )
    index = (
        postings.withColumnsRenamed({"block": "partner", "is_open": "kind"})
        .groupBy("shingle", "kind", "partner")
        .agg(
            count("*").alias("holders"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("reach").alias("best_reach"),
        )
    )
    return (
        postings.withColumn(
            "kind", expr("explode(if(is_open, array(true, false), array(true)))")
        )
        .join(index, ["shingle", "kind"])
        .filter("partner <> block OR kind <> is_open OR holders > 1")
        .filter(
            f"smallest * {num} <= size * {denom} AND size * {num} <= largest * {denom}"
        )
        .filter("smallest <= reach AND size <= best_reach")
        .select("first", "block", "partner")
        .distinct()
    )
