"""Detect secrets and distinguish live credentials from copied examples by distinct owner count.

A real key belongs to a single owner, however often that owner repeats it, while a key from a
tutorial or test fixture appears under many owners. Only built-in DataFrame functions are used.
Candidates are hashed first, so plaintext secrets are never shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    expr,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tripmart.llm.frames import let, store, with_group_aggregates


@dataclass(frozen=True)
class Rule:
    """A regex rule whose capture ``group`` holds a secret of at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", least=18),
    Rule("hex", "[0-9a-f]{16,}", least=16),
)
# Long tokens with digits and mixed-case letters. This is a weak signal, so report it only if live.
OPAQUE_TOKEN_RULE = Rule(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    least=24,
)
RULES = (*BASE_RULES, OPAQUE_TOKEN_RULE)

# Substrings that mark a value as a placeholder rather than a real secret.
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "xxxxxx",
)
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start, then `RULES` order.

    Each finding has the ``start`` and ``end`` offsets of the match in code points, its ``kind``,
    the number of distinct ``owners`` and ``repositories`` with the same value, and a ``verdict``:

    - ``example`` with at least ``example_owners`` owners and ``example_repositories`` repositories;
    - otherwise ``placeholder`` if the value does not look random;
    - otherwise ``live`` for a single owner, or ``shared`` for multiple owners.

    `BASE_RULES` matches are always reported. `OPAQUE_TOKEN_RULE` matches are reported only if they
    are live and overlap no other match. Repositories are scoped by owner, and null counts as a
    regular owner or repository. Null and empty texts have no findings, and long texts are never
    truncated. Duplicate rows are each reported but do not inflate the counts. All other columns are
    dropped, and empty input returns an empty result.
    """
    # Materialize the generated row IDs so they stay stable if an executor is lost.
    scanned = store(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            xxhash64(owner).alias("owner"),
            xxhash64(xxhash64(owner), repository).alias("repository"),
            concat(
                *(
                    _find_rule_matches(rule_index, rule)
                    for rule_index, rule in enumerate(RULES)
                )
            ).alias("found"),
        )
    )
    candidates = with_group_aggregates(
        store(_locate(scanned)),
        ["digest"],
        "row",
        count_distinct("owner").alias("owners"),
        count_distinct("repository").alias("repositories"),
    )
    is_example = expr(
        f"owners >= {example_owners} AND repositories >= {example_repositories}"
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    kind = get(lit([rule.kind for rule in RULES]), "rule")
    finding = struct(
        "start", "rule", "end", "kind", "owners", "repositories", "verdict"
    )
    findings_by_row = (
        candidates.withColumns({"verdict": verdict, "kind": kind})
        .filter((col("kind") != OPAQUE_TOKEN_RULE.kind) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    findings = transform(coalesce("findings", array()), lambda x: x.dropFields("rule"))
    return scanned.join(findings_by_row, "row", "left").select(
        "doc_id", findings.alias("findings")
    )


def _find_rule_matches(rule_index: int, rule: Rule) -> Column:
    """Return a rule's leftmost non-overlapping matches, each with its length and preceding gap."""
    text = col("text").cast("string")
    pattern = lit(rule.pattern)

    def build_match_struct(pair: Column) -> Column:
        value = regexp_extract(pair["match"], rule.pattern, rule.group)
        has_enough_distinct = (
            size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(rule_index).alias("rule"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (length(value) >= rule.least).alias("is_long"),
            unhex(sha2(value, 256)).alias("digest"),
            (
                has_enough_distinct & ~lower(value).rlike("|".join(PLACEHOLDER_WORDS))
            ).alias("looks_random"),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        pairs = arrays_zip(gaps.alias("gap"), matches.alias("match"))
        return when(size(matches) > 0, transform(pairs, build_match_struct)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, pattern, 0), with_gaps)


def _locate(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate, with ``start`` and ``end`` from cumulative gaps and lengths."""
    matches = scanned.select("row", "owner", "repository", posexplode("found"))
    rule_window = Window.partitionBy("row", "rule").orderBy("pos")
    end = F.sum(col("gap") + col("length")).over(rule_window)
    candidates = (
        matches.select("row", "owner", "repository", "pos", "col.*")
        .repartition("row")
        .withColumn("end", end)
        .filter("is_long")
        .withColumn("start", col("end") - col("length"))
    )
    is_base = col("rule") < len(BASE_RULES)
    doc_window = Window.partitionBy("row")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = (prev_base_end > col("start")) | (next_base_start < col("end"))
    flagged = candidates.withColumn(
        "is_kept", is_base | ~overlaps_base.eqNullSafe(True)
    )
    return flagged.filter("is_kept").drop("pos", "gap", "length", "is_long", "is_kept")
