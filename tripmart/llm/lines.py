"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Uses only DataFrame functions. Hashes are shuffled instead of text wherever possible: identical
lines are grouped by digest, and a line's text is fetched only if it shares a segment with another
line. Lines generated from the same template produce hot segment keys, so they are re-segmented at
the positions where they differ.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.llm.edit_distance import (
    bigram_parities,
    within_edit_distance,
    segment_keys_at_offsets,
    passes_parity_filter,
    with_segment_keys,
)
from tripmart.llm.frames import unique_column_name, let, get_shuffle_partitions, store
from tripmart.operators.joins import join_summary

# Lines that share a segment are compared in tiles of about this many lines per side.
TILE_LINES = 512
# Above this many lines per segment key, re-segmenting is cheaper than comparing all pairs.
HOT_KEY_LINES = 4096
# About GUIDE_LINES lines are sampled per hot key to find the positions where its lines vary:
# those whose trigram occurs at most FEW_HOLDERS times in the sample.
GUIDE_LINES, FEW_HOLDERS = 64, 8

# Duplicates of a line are salted across this many tasks, one per bit of a long.
_NUM_SALTS = 64
_WHITESPACE = " \t\v\f\r"
_POSITION_COLUMNS = ("id", "version", "line_no")
_DIGEST_COLUMNS = ("digest", "second_digest")


def dedup_lines(
    docs: DataFrame,
    edits: int = 2,
    tile_lines: int = TILE_LINES,
    crowd_lines: int = HOT_KEY_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    A line is removed if any earlier line, by ``doc_id`` and position, is within ``edits``
    insertions, deletions and substitutions, even if that line is also removed. Texts are split on
    line feeds, and surrounding whitespace is ignored when comparing. Blank lines are always kept
    and never match. All other lines use the same threshold, so any two lines of at most ``edits``
    characters match. ``tile_lines`` (tile size) and ``crowd_lines`` (hot key threshold) only affect
    how the work is partitioned, never the result.

    Null and empty texts are unchanged and have zero lines; a text with all its lines removed
    becomes empty. Lines are never truncated. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and texts that share an id are ordered
    by hash.
    Empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    if edits < 0:
        raise ValueError("the number of edits cannot be negative")
    lines = (
        _explode_lines(docs)
        .filter("length > 0")
        .withColumn("salt", pmod(F.hash(*_POSITION_COLUMNS), _NUM_SALTS))
    )
    distinct_lines = store(_distinct_lines(lines, edits))
    candidates = _split_hot_keys(
        store(_find_candidate_lines(docs, distinct_lines, edits)), edits, crowd_lines
    )

    salts = expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    duplicate_groups = distinct_lines.filter("copies > 1").select(
        *_DIGEST_COLUMNS, _place().alias("first"), explode(salts).alias("salt")
    )
    occurrences = lines.select(*_DIGEST_COLUMNS, "salt", *_POSITION_COLUMNS).join(
        duplicate_groups, [*_DIGEST_COLUMNS, "salt"]
    )
    duplicates = occurrences.filter(_place() != col("first")).select(*_POSITION_COLUMNS)
    duplicates = duplicates.unionByName(_near_repeats(candidates, edits, tile_lines))
    by_document = duplicates.groupBy(struct("id", "version").alias("document"))
    return _remove_lines(
        docs, store(by_document.agg(collect_set("line_no").alias("line_nos")))
    )


def _document_key() -> Column:
    """Return the composite key that identifies and orders documents."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return struct(doc_id.alias("id"), F.hash("text").alias("version"))


def _place(prefix: str = "") -> Column:
    return struct(*(col(prefix + name).alias(name) for name in _POSITION_COLUMNS))


def _strip_whitespace(line: Column) -> Column:
    # Trimming scans the whole line, so skip it unless there is leading or trailing whitespace.
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    texts = docs.select(_document_key().alias("document"), "text")
    lines = texts.select(
        "document.*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", _strip_whitespace(col("line"))).selectExpr(
        "*",
        "length(line) AS length",
        "xxhash64(line) AS digest",
        "hash(line) AS second_digest",
    )


def _distinct_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Return each distinct line's first position, ``copies`` and ``keys`` (indexed keys first).

    ``salts`` is a bitmask of the salts in use, so a rare line is replicated to only a few tasks.
    """
    salt_mask = expr("bit_or(shiftleft(1L, salt)) AS salts")
    return (
        with_segment_keys(lines, edits)
        .groupBy(*_DIGEST_COLUMNS, "keys")
        .agg(F.min(_place()).alias("first"), count("*").alias("copies"), salt_mask)
        .select(*_DIGEST_COLUMNS, "first.*", "copies", "salts", "keys")
    )


def _filter_colliding_postings(postings: DataFrame) -> DataFrame:
    """Keep the ``postings`` that collide on an indexed key, grouped by line position.

    Each posting includes the number of ``lines`` that share its key.
    """
    colliding_keys = store(
        postings.groupBy("key")
        .agg(count("*").alias("lines"), bool_or("is_indexed").alias("is_indexed"))
        .filter("lines > 1 AND is_indexed")
        .select("key", "lines")
    )
    return store(
        postings.join(colliding_keys, "key")
        .groupBy(*_POSITION_COLUMNS)
        .agg(collect_list(struct("key", "is_indexed", "lines")).alias("postings"))
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, edits: int
) -> DataFrame:
    """Return lines that collide in the segment index, with their text and matching ``postings``."""
    keys = distinct_lines.select(
        *_POSITION_COLUMNS, posexplode("keys").alias("number", "key")
    )
    candidates = _filter_colliding_postings(
        keys.selectExpr(*_POSITION_COLUMNS, "key", f"number <= {edits} AS is_indexed")
    )
    candidates_by_doc = candidates.groupBy(
        struct("id", "version").alias("document")
    ).agg(collect_list(struct("line_no", "postings")).alias("wishes"))
    texts = docs.select(_document_key().alias("document"), "text").join(
        candidates_by_doc, "document"
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wishes", lambda x: x.withField("line", get(lines, x["line_no"]))
        )

    # Extract the lines before exploding; otherwise every output row would carry the full document.
    candidate_lines = texts.select(
        "document.*", inline(let(split("text", "\n"), attach_line_text))
    )
    return candidate_lines.withColumn(
        "line", _strip_whitespace(col("line"))
    ).withColumns({"length": length("line"), "parities": bigram_parities(col("line"))})


def _split_hot_keys(suspects: DataFrame, edits: int, crowd_lines: int) -> DataFrame:
    """Split hot keys into subkeys such that lines within the edit distance still share a key."""
    hot_lines = suspects.filter(array_max("postings.lines") > crowd_lines)
    if hot_lines.isEmpty():
        return suspects
    postings = hot_lines.select(*_POSITION_COLUMNS, "line", inline("postings")).filter(
        f"lines > {crowd_lines}"
    )
    offsets_by_key = store(_compute_balanced_offsets(postings, edits))
    offsets = [zeroifnull(get("starts", i + 1)) for i in range(edits)]
    subkeys = join_summary(
        postings, offsets_by_key, ["key"], offsets_by_key.count()
    ).select(
        "*",
        posexplode(segment_keys_at_offsets(col("line"), offsets)).alias(
            "number", "segment"
        ),
    )
    subkeys = subkeys.selectExpr(
        *_POSITION_COLUMNS,
        "xxhash64(key, segment) AS key",
        f"is_indexed AND number <= {edits} AS is_indexed",
    )
    rekeyed_lines = store(
        hot_lines.drop("postings").join(
            _filter_colliding_postings(subkeys), list(_POSITION_COLUMNS)
        )
    )
    non_hot_postings = F.filter(
        "postings", lambda posting: posting["lines"] <= crowd_lines
    )
    return suspects.withColumn("postings", non_hot_postings).unionByName(rekeyed_lines)


def _compute_balanced_offsets(postings: DataFrame, edits: int) -> DataFrame:
    """Compute segment ``starts`` per ``key`` that evenly divide the positions where its lines vary.

    ``starts`` is null if the sample shows no variation. Poor offsets hurt performance but never
    cause a missed match.
    """
    sampled_lines = postings.filter(
        pmod(xxhash64(*_POSITION_COLUMNS), "lines") < GUIDE_LINES
    )
    trigrams = regexp_extract_all("line", lit("(?s)(?=(...))."))
    quantiles = [i / (edits + 1) for i in range(edits + 1)]
    offsets = (
        sampled_lines.select("key", posexplode(trigrams).alias("position", "trigram"))
        .withColumn("holders", count("*").over(Window.partitionBy("key", "trigram")))
        .filter(col("holders") <= FEW_HOLDERS)
        .groupBy("key")
        .agg(percentile_approx(col("position") + 1, quantiles).alias("starts"))
    )
    return postings.select("key").distinct().join(offsets, "key", "left")


def _near_repeats(suspects: DataFrame, edits: int, tile_lines: int) -> DataFrame:
    """Return the positions of lines within the edit distance of an earlier line.

    The semi-join stops at each line's first match, so pairs are never materialized. Frequent
    segment keys are split into a grid of tiles: each line is replicated across one row as the later
    line and across one column as the earlier line.
    """
    postings = suspects.select(
        *_POSITION_COLUMNS, "line", "length", "parities", inline("postings")
    )
    # Cap the grid at a few tiles per task; more would only increase replication.
    max_buckets = 2 * round(get_shuffle_partitions(suspects) ** 0.5)
    num_buckets = expr(f"int(least(ceil(lines / {tile_lines}), {max_buckets}))")
    bucket = pmod(F.hash(*_POSITION_COLUMNS), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    tiled = postings.select("*", bucket.alias("own"), all_buckets.alias("every"))
    earlier = tiled.toDF(*(f"earlier_{name}" for name in tiled.columns))

    same_tile = expr(
        "key = earlier_key AND own = earlier_every AND every = earlier_own"
    )
    is_candidate = (
        passes_parity_filter(col("parities"), col("earlier_parities"), edits)
        & expr(f"abs(length - earlier_length) <= {edits}")
        & expr("if(earlier_length <= length, earlier_is_indexed, is_indexed)")
        & (_place("earlier_") < _place())
    )
    is_near_duplicate = when(
        is_candidate, within_edit_distance(col("line"), col("earlier_line"), edits)
    )
    return tiled.join(earlier, same_tile & is_near_duplicate, "left_semi").select(
        *_POSITION_COLUMNS
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines listed in ``line_nos`` from the text of each ``document``."""
    doc_key_col, line_nos_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "gone", "lines")
    )
    joined = docs.join(
        removals.toDF(doc_key_col, line_nos_col),
        _document_key() == col(doc_key_col),
        "left",
    )
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), line_nos_col
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(col(line_nos_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": when(col("text") != "", size(lines_col)).otherwise(0).cast("bigint"),
        "n_removed": zeroifnull(array_size(line_nos_col)).cast("bigint"),
    }
    with_lines = joined.withColumn(lines_col, split("text", "\n"))
    return with_lines.withColumns(output_columns).drop(
        doc_key_col, line_nos_col, lines_col
    )
