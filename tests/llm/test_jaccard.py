import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    TEXT_COLUMNS,
    collect_by_doc_id,
    generate_text,
    make_texts_df,
    words,
)
from tripmart.llm import tiles
from tripmart.llm.components import connected_components
from tripmart.llm.jaccard import drop_near_duplicates, jaccard_join
from tripmart.llm.queries import similar_documents
from tripmart.sources.literals import literal_table


def shingles(text, size):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(bool(tokens), len(tokens) - size + 1))
    }


def brute_force_components(vertex_count, edges):
    roots = list(range(vertex_count))
    for source, target in edges:
        low, high = sorted((roots[source], roots[target]))
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicate_corpus():
    """Build near-duplicate chains and clusters around the thresholds, plus noise and edge cases."""
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one\ttwo",
        "ONE two",
        "Ä b",
        "ä b",
        "a a a a a a a",
    ]
    for length, variant_count, is_chain in [
        (120, 90, False),
        (60, 40, True),
        (12, 30, False),
    ]:
        base = words(rng, length)
        for _ in range(variant_count):
            variant = list(base)
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randint(0, 2)] = words(
                    rng, rng.randint(0, 2)
                )
            texts.append(" ".join(variant))
            base = variant if is_chain else base
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(60)]
    texts += [generate_text(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, threshold, block", [(3, "0.9", 4000), (5, "0.8", 10**5), (1, "0.5", 2000)]
)
def test_matches_brute_force(spark, size, threshold, block):
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingles(text, size) for text in texts]
    edges = {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    }
    roots = brute_force_components(len(texts), edges)
    degrees = [sum(doc_id in edge for edge in edges) for doc_id in range(len(texts))]

    docs = make_texts_df(spark, texts)
    join = jaccard_join(docs, size, float(threshold), block, batch_bytes=20_000)
    actual = collect_by_doc_id(join.classes(), "n_shingles", "component_id")
    assert actual == list(zip(map(len, shingle_sets), roots, strict=True))
    assert collect_by_doc_id(join.link_counts(), "n_links") == degrees
    actual_with_counts = collect_by_doc_id(
        join.classes_with_link_counts(), "component_id", "n_links"
    )
    assert actual_with_counts == list(zip(roots, degrees, strict=True))

    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (
        collect_by_doc_id(join.membership(), "representative_id") == representative_ids
    )
    expected_pairs = [
        (*edge, similarity)
        for edge, similarity in edges.items()
        if set(edge) <= set(representative_ids)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == expected_pairs


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbers = [str(number) for number in range(100_000)]
    texts = [numbers, numbers[:90_000], numbers[10_001:]]
    join = jaccard_join(
        make_texts_df(spark, map(" ".join, texts)), words=1, threshold=0.9
    )
    assert collect_by_doc_id(join.classes(), "component_id") == [0, 0, 2]
    assert collect_by_doc_id(join.link_counts(), "n_links") == [1, 1, 0]


def test_similar_documents_returns_link_count_per_row(spark, tmp_path):
    text = generate_text(random.Random(9), 80)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"{text} more"),
        (4, "alone"),
        (5, None),
    ]
    literal_table(spark, TEXT_COLUMNS, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_doc_id(
        similar_documents(spark, str(tmp_path)), "component_id", "n_links"
    )
    assert actual == [*[(1, 3)] * 4, (4, 0), (5, 0)]


def test_clustering_many_near_duplicates_uses_few_tiles(spark, monkeypatch):
    base = [f"word{number}" for number in range(200)]
    texts = [
        " ".join([*base[: n % 200], f"own{n}", *base[n % 200 :]]) for n in range(1000)
    ]
    shuffled_sets = spark.sparkContext.accumulator(0)
    original_span = tiles.span
    monkeypatch.setattr(
        tiles,
        "span",
        lambda *tile: shuffled_sets.add(len(tile[0])) or original_span(*tile),
    )
    join = jaccard_join(
        make_texts_df(spark, texts), words=3, threshold=0.9, block_shingles=2560
    )
    assert set(collect_by_doc_id(join.classes(), "component_id")) == {0}
    # Comparing against all 100 blocks would shuffle every shingle set 100 times.
    assert shuffled_sets.value < 15 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(6), 80)
    other_text = generate_text(random.Random(7), 80)
    expected = [(1, text), (4, None), (5, ""), (6, ""), (7, other_text), (None, text)]
    docs = literal_table(
        spark, TEXT_COLUMNS, [*expected, (1, text), (2, text + " more"), (3, text)]
    )
    assert collect_by_doc_id(drop_near_duplicates(docs), "doc_id", "text") == expected


def test_connected_components_of_long_path_and_star_graphs(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(70, 100)),
    ]
    components_df = connected_components(
        literal_table(spark, {"one": "bigint", "other": "bigint"}, edges)
    )
    roots = enumerate(brute_force_components(100, edges))
    assert sorted(map(tuple, components_df.collect())) == [
        pair for pair in roots if pair[0] != pair[1]
    ]
