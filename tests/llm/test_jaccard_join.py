import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from haulsight.llm.components import find_connected_components
from haulsight.llm.divide_skip import InvertedLists
from haulsight.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))}
        if tokens
        else set()
    )


def brute_force_links(shingle_sets, threshold):
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    return [
        (doc_id, other_id, len(a & b))
        for (doc_id, a), (other_id, b) in pairs
        if len(a & b) >= threshold * len(a | b)
    ]


def brute_force_components(n_nodes, links):
    components = list(range(n_nodes))
    for src, dst, *_ in links:
        min_label, max_label = sorted((components[src], components[dst]))
        components = [
            min_label if component == max_label else component
            for component in components
        ]
    return components


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.randrange(10**6)}"
    return edited


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = random.Random(1)
    for _ in range(60):
        sets = [
            set(rng.choices(range(60), range(60, 0, -1), k=rng.randint(1, 70)))
            for _ in range(30)
        ]
        index = InvertedLists([np.array(sorted(tokens)) for tokens in sets])
        base_overlap = rng.randint(1, 25)
        min_overlaps = np.array([base_overlap + rng.randint(0, 3) for _ in sets])
        candidates = sorted(rng.sample(range(1, 30), 20))
        expected = [
            (n, len(sets[0] & sets[n]))
            for n in candidates
            if len(sets[0] & sets[n]) >= min_overlaps[n]
        ]
        assert list(index.search(0, min_overlaps, candidates)) == expected


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(3, "0.9", 6), (5, "0.8", 256), (1, "0.5", 10)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, tile):
    rng = random.Random(width)
    base_tokens = words(rng, 110)
    chain = [words(rng, 90)]
    passage = generate_text(rng, 60)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        " ".join(apply_random_edits(rng, base_tokens, rng.randint(0, 3)))
        for _ in range(45)
    ] + [" ".join(tokens) for tokens in chain]
    texts += [
        f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(25)
    ] + [generate_text(rng, n) for n in range(12)]
    texts += [None, "", " \t", "Two words", "two\nWORDS ", "É", "é"]
    rng.shuffle(texts)
    shingle_sets = [get_shingles(text, width) for text in texts]
    links = brute_force_links(shingle_sets, Fraction(threshold))

    join = JaccardJoin(make_documents(spark, texts), width, float(threshold), tile)
    components = brute_force_components(len(texts), links)
    assert collect_sorted_tuples(join.components()) == [
        (n, len(shingle_sets[n]), components[n]) for n in range(len(texts))
    ]
    representative_links = [
        link for link in links if all(texts.index(texts[n]) == n for n in link[:2])
    ]
    assert (
        collect_sorted_tuples(join.links(), "doc_id", "other_id", "overlap")
        == representative_links
    )
    assert collect_sorted_tuples(join.link_counts()) == [
        (n, sum(n in link[:2] for link in links)) for n in range(len(texts))
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"n{i}" for i in range(200_002)]
    ten_shingles = "a b c d e f g h i j k l"
    texts = [
        ten_shingles,
        ten_shingles[:-2],
        ten_shingles[4:],
        " ".join(tokens),
        " ".join(tokens[:180_001]),
    ]
    components = JaccardJoin(make_documents(spark, texts), 3, 0.9).components()
    assert collect_sorted_tuples(components) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 8, 2),
        (3, 200_000, 3),
        (4, 179_999, 4),
    ]


def test_link_counts_include_identical_texts_but_not_duplicate_rows_or_empty_texts(
    spark,
):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (4, None),
        (5, None),
        (6, ""),
        (7, "c"),
        (None, "c"),
    ]
    counts = JaccardJoin(
        with_clashing_columns(table(spark, "documents", rows), "copies", "partner")
    ).link_counts()
    assert collect_sorted_tuples(counts) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert JaccardJoin(make_documents(spark, [])).link_counts().count() == 0


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    nodes = random.Random(2).sample(range(1, 301), 300)
    edges = [*zip(nodes, nodes[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    expected = [(node, 1) for node in range(2, 301)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(make_df(spark, "one bigint, other bigint", edges))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_clashing_columns(
        table(spark, "documents", docs), "component_id", "row", "copy", "leader"
    )
    deduplicated = deduplicate_by_component(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 0, 1, 3, 4]
    assert deduplicate_by_component(make_documents(spark, [])).count() == 0
