import random
import re

import pytest

from haulsight.llm.decontamination import measure_contamination, drop_contaminated
from haulsight.llm.positional_index import PositionalIndex
from tests.building import collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_text, table, with_clashing_columns


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(texts, items, window, slop):
    matches = []
    for item_id, item in enumerate(map(split, items)):
        width = min(len(item), window or len(item))
        for item_start in range(len(item) - width + 1 if item else 0):
            phrase = item[item_start : item_start + width]
            for doc_id, tokens in enumerate(map(split, texts)):
                for start in (
                    pos for pos, token in enumerate(tokens) if token == phrase[0]
                ):
                    remaining, end = list(phrase), start
                    while remaining and end < min(len(tokens), start + width + slop):
                        remaining = remaining[tokens[end] == remaining[0] :]
                        end = end + 1
                    if not remaining:
                        matches.append((str(item_id), item_start, doc_id, start, end))
    return sorted(matches)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (4, 0), (None, 2), (3, 1)])
def test_phrase_and_proximity_search_match_brute_force(spark, window, slop):
    rng = random.Random(1)
    vocab = ["a", "B", "c,", "É", "é", "7", "a-b", "rare"]
    texts = [
        " ".join(rng.choices(vocab, [9, 9, 9, 3, 3, 3, 3, 1], k=rng.randint(0, 40)))
        for _ in range(40)
    ]
    items = [" ".join(rng.choices(vocab, k=rng.randint(0, 7))) for _ in range(25)] + [
        texts[3],
        "unknown a",
    ]
    index = PositionalIndex.build(make_documents(spark, texts), segment_bytes=300)
    matches = index.search(
        table(spark, "benchmark", list(enumerate(items))), window, slop, block_bytes=800
    )
    assert (
        sorted(map(tuple, matches.collect()))
        == brute_force_matches(texts, items, window, slop)
        != []
    )


def test_hits_are_counted_once_and_never_cross_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        f"Say: {item.upper()}!",
        "one two three four five",
        "six seven eight nine ten",
    ]
    texts += ["so short, so short", None, ""]
    benchmark = [
        (10, item),
        (9, item),
        (9, item),
        (2, "So short"),
        (None, "five"),
        (3, None),
        (4, "?!"),
    ]
    report = measure_contamination(
        PositionalIndex.build(make_documents(spark, texts)),
        table(spark, "benchmark", benchmark),
    )
    assert collect_sorted_tuples(report) == [
        (0, 12, 11, ["10", "9"], True),
        (1, 5, 1, [], True),
        (2, 5, 0, [], False),
        (3, 4, 4, ["2"], True),
        (4, 0, 0, [], False),
        (5, 0, 0, [], False),
    ]


def test_reloaded_index_finds_match_at_end_of_long_text(spark, tmp_path):
    rng = random.Random(2)
    item = generate_text(rng, 12, "bb")
    PositionalIndex.build(
        make_documents(spark, [f"{generate_text(rng, 1000) * 900} {item}"])
    ).save(f"{tmp_path}/index")
    report = measure_contamination(
        PositionalIndex.load(spark, f"{tmp_path}/index"),
        table(spark, "benchmark", [(1, item)]),
    )
    assert collect_sorted_tuples(report, "n_hit") == [(12,)]


def test_filter_preserves_columns_duplicates_and_null_ids(spark):
    docs = table(
        spark,
        "documents",
        [(1, "a leak"), (1, "a leak"), (2, "clean"), (2, "clean"), (None, "leak")],
    )
    docs = with_clashing_columns(docs, "contaminated", "start", "item_id")
    benchmark = with_clashing_columns(
        table(spark, "benchmark", [(1, "leak")]), "doc_id"
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.text for row in clean_docs.collect()) == [
        "clean",
        "clean",
        "leak",
    ]
    assert collect_sorted_tuples(
        measure_contamination(PositionalIndex.build(docs), benchmark), "doc_id", "n_hit"
    ) == [(1, 1), (2, 0)]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), table(spark, "benchmark", [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, ["a", None]), table(spark, "benchmark", [])
        ).count()
        == 2
    )
    assert (
        drop_contaminated(
            make_documents(spark, [None]), table(spark, "benchmark", [(1, "a")])
        ).count()
        == 1
    )


def test_repeated_item_windows_are_deduplicated_to_avoid_quadratic_matches(spark):
    index = PositionalIndex.build(
        table(
            spark, "documents", [(1, "0 " * 50_000), (2, "x 0 1 0 1 0 1 0 1 0 1 0 y")]
        )
    )
    items = table(
        spark, "benchmark", [(7, "0 " * 20_000), (8, "0 " * 10), (9, "1 0 " * 5_000)]
    )
    match_counts = (
        index.search(items, window=10, once_per_item=True)
        .groupBy("item_id", "item_start", "doc_id")
        .count()
    )
    assert collect_sorted_tuples(match_counts) == [
        ("7", 0, 1, 49_991),
        ("8", 0, 1, 49_991),
        ("9", 0, 2, 1),
        ("9", 1, 2, 1),
    ]
    report = collect_sorted_tuples(
        measure_contamination(index, items), "doc_id", "n_hit", "item_ids"
    )
    assert report == [(1, 50_000, ["7", "8"]), (2, 11, ["9"])]
