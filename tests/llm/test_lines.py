import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    inline,
    lit,
    pmod,
    sort_array,
)

from tests.llm.corpus import (
    TEXT_COLUMNS,
    collect_by_doc_id,
    generate_text,
    make_texts_df,
)
from tripmart.llm import lines as line_dedup
from tripmart.llm.edit_distance import (
    bigram_parities,
    within_edit_distance,
    segment_keys_at_offsets,
    passes_parity_filter,
    with_segment_keys,
)
from tripmart.llm.lines import dedup_lines
from tripmart.sources.literals import literal_table


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), None
    )
    if prefix_len is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.choice(
            [0, len(text), *(rng.randint(0, len(text)) for _ in range(4))]
        )
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_edit_distance_check_is_exact_and_filters_have_no_false_negatives(spark, edits):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 70))) for _ in range(1200)]
    pairs = [
        sorted(
            (text, apply_random_edits(rng, text, rng.randint(0, edits + 3))), key=len
        )
        for text in texts
    ]
    short, long = col("short"), col("long")
    pairs_df = literal_table(spark, {"short": "string", "long": "string"}, pairs)
    for side in pairs_df.columns:
        lines_df = pairs_df.withColumns({"line": col(side), "length": F.length(side)})
        pairs_df = with_segment_keys(lines_df, edits).withColumnRenamed(
            "keys", f"{side}_keys"
        )
    keys = F.slice("short_keys", 1, edits + 1), "long_keys"
    result_df = pairs_df.select(
        short,
        long,
        within_edit_distance(short, long, edits),
        within_edit_distance(long, short, edits),
        passes_parity_filter(bigram_parities(short), bigram_parities(long), edits),
        arrays_overlap(*keys),
    )
    for left, right, forward, backward, *filter_results in result_df.collect():
        assert forward == backward == is_within_edit_distance(left, right, edits), (
            left,
            right,
        )
        assert all(filter_results) or not forward, (left, right)


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_near_duplicates_share_segment_key_for_any_split_offsets(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("abcdefg😀", k=rng.randint(0, 40))) for _ in range(1500)
    ]
    pairs = [
        sorted((text, apply_random_edits(rng, text, edits)), key=len) for text in texts
    ]
    pairs_df = literal_table(spark, {"short": "string", "long": "string"}, pairs)
    offsets = [pmod(F.hash("short", lit(i)), 45) for i in range(edits)]
    sorted_offsets = [sort_array(array(*offsets))[i] for i in range(edits)]
    index_keys = F.slice(
        segment_keys_at_offsets(col("short"), sorted_offsets), 1, edits + 1
    )
    has_shared_key = arrays_overlap(
        index_keys, segment_keys_at_offsets(col("long"), sorted_offsets)
    )
    assert pairs_df.filter(has_shared_key).count() == len(pairs)


@pytest.mark.parametrize(
    "edits, tile_lines, crowd_lines",
    [(1, 512, 4096), (2, 8, 4096), (2, 8, 5), (0, 8, 1)],
)
def test_matches_brute_force(spark, edits, tile_lines, crowd_lines):
    rng = random.Random(edits)
    base_lines = [
        generate_text(rng, 30)[:length]
        for length in (1, 4, 8, 17, 29, 31, 48, 54, 96, 96, 96)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(count)
        )
        for count in rng.choices(range(1, 9), k=90)
    ]
    seen, expected = [], []
    for text in texts:
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" ")
            if not line or not any(
                is_within_edit_distance(line, previous, edits)
                for previous in seen
                if previous
            ):
                retained_lines.append(raw_line)
            seen.append(line)
        expected.append(
            ("\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines))
        )
    docs = make_texts_df(spark, texts)
    result_df = dedup_lines(docs, edits, tile_lines=tile_lines, crowd_lines=crowd_lines)
    assert collect_by_doc_id(result_df, "text", "n_removed") == expected


def test_deduplicates_short_lines_and_preserves_blank_lines(spark):
    texts = ["Menu\n\n*\n \nMenu", "\n".join(["Back to top"] * 500), " Menu\t\n\n \n*"]
    assert collect_by_doc_id(
        dedup_lines(make_texts_df(spark, texts)), "text", "n_removed"
    ) == [
        ("Menu\n\n*\n ", 1),
        ("Back to top", 499),
        ("\n ", 2),
    ]


def test_full_edit_distance_applies_to_short_lines(spark):
    originals = [
        "All rights reserved.",
        "Subscribe to our weekly digest",
        "Page 10",
        "OK",
    ]
    near_duplicates = [
        "All rights reserved",
        "Subscribe to our weekly diges",
        "Page 27",
        "(OK)",
        "*",
    ]
    distinct_lines = ["Some rights reserved", "Page 345", "Yes"]
    docs = make_texts_df(
        spark, map("\n".join, (originals, near_duplicates, distinct_lines))
    )
    assert collect_by_doc_id(dedup_lines(docs), "n_removed") == [
        0,
        len(near_duplicates),
        0,
    ]


def test_templated_lines_do_not_cause_key_skew(spark, monkeypatch):
    rng = random.Random(5)
    templates = [
        "Thank you for writing to us; your request has the number {}{} and will be read soon.",
        "{} was sent to the address that you gave us when you signed up, under the code {}",
    ]
    fields = [(rng.randbytes(6).hex(), rng.randbytes(6).hex()) for _ in range(5000)]
    templated_lines = [
        template.format(*values) for values in fields for template in templates
    ]
    near_duplicates = [
        apply_random_edits(rng, line, 2) for line in rng.sample(templated_lines, 500)
    ]
    near_repeats_spy = Mock(wraps=line_dedup._near_repeats)
    monkeypatch.setattr(line_dedup, "_near_repeats", near_repeats_spy)

    result_df = dedup_lines(
        make_texts_df(spark, ["\n".join(templated_lines), "\n".join(near_duplicates)])
    )
    assert collect_by_doc_id(result_df, "n_removed") == [0, len(near_duplicates)]
    postings_df = near_repeats_spy.call_args.args[0].select(inline("postings"))
    assert (
        postings_df.groupBy("key").count().agg(F.max("count")).first()[0]
        < len(fields) / 20
    )


@pytest.mark.parametrize("crowd_lines", [4096, 1])
def test_handles_edge_case_rows(spark, crowd_lines):
    line = "a line that is long enough to be matched"
    long_line = generate_text(random.Random(3), 5000)
    rows = [
        (1, f"{line}\n\nshort\n{long_line}"),
        (1, f"{line}\n\nshort\n{long_line}"),
        (2, f"\t{line} \r\n\nshort\n!{long_line}!"),
        (3, line),
        (4, ""),
        (5, None),
        (6, f"{long_line}123"),
        (None, f"{line}s\nnew"),
    ]
    result_df = dedup_lines(
        literal_table(spark, TEXT_COLUMNS, rows), crowd_lines=crowd_lines
    )
    assert collect_by_doc_id(result_df, "text", "n_lines", "n_removed") == [
        *[(rows[0][1], 4, 0)] * 2,
        ("", 4, 3),
        ("", 1, 1),
        ("", 0, 0),
        (None, 0, 0),
        (f"{long_line}123", 1, 0),
        ("new", 2, 1),
    ]


def test_removes_every_line_of_long_near_duplicate_document(spark):
    lines = [random.Random(seed).randbytes(24).hex() for seed in range(20_000)]
    result_df = dedup_lines(make_texts_df(spark, ["\n".join(lines), "!\n".join(lines)]))
    assert collect_by_doc_id(result_df, "n_lines", "n_removed") == [
        (20_000, 0),
        (20_000, 20_000),
    ]
