import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from haulsight.llm.arrays import lengths_to_offsets
from haulsight.llm.collection_bwt import sort_suffixes
from haulsight.llm.substring_dedup import (
    remove_spans,
    find_repeated_phrase_spans,
    find_repeated_spans,
    without_repeats,
)
from tests.building import collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_text, table, with_clashing_columns


def brute_force_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    spans = []
    for doc_id, data in enumerate(encoded):
        covered = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[hash(data[pos : pos + length])] > 1:
                covered[pos : pos + length] = b"x" * length
        spans += [(doc_id, *run.span()) for run in re.finditer(b"x+", covered)]
    return spans


def brute_force_phrase_spans(texts, words):
    encoded = [(text or "").encode() for text in texts]
    tokens = [list(re.finditer(rb"\S+", data)) for data in encoded]
    phrases = [
        [
            (first.start(), last.end())
            for first, last in zip(doc_tokens, doc_tokens[words - 1 :])
        ]
        for doc_tokens in tokens
    ]
    counts = Counter(
        data[start:end]
        for data, doc_phrases in zip(encoded, phrases)
        for start, end in doc_phrases
    )
    spans = []
    for doc_id, data in enumerate(encoded):
        covered = bytearray(len(data))
        for start, end in phrases[doc_id]:
            if counts[data[start:end]] > 1:
                covered[start:end] = b"x" * (end - start)
        spans += [(doc_id, *run.span()) for run in re.finditer(b"x+", covered)]
    return spans


@pytest.mark.parametrize(
    ("n_symbols", "longest", "block"),
    [(1, 9, 3), (3, 12, 1), (3, 40, 16), (256, 300, 500)],
)
def test_bwt_lcp_and_suffix_array_match_naive_sort(tmp_path, n_symbols, longest, block):
    rng = random.Random(n_symbols)
    for n_strings in (0, 1, 2, 9):
        strings = [
            bytes(rng.choices(range(n_symbols), k=rng.randint(0, longest)))
            for _ in range(n_strings)
        ] * 2
        offsets = lengths_to_offsets([len(string) for string in strings])
        result = sort_suffixes(
            np.frombuffer(b"".join(strings), np.uint8), offsets, str(tmp_path), block
        )

        expected = sorted(
            (string[pos:], n, pos)
            for n, string in enumerate(strings)
            for pos in range(len(string) + 1)
        )
        suffixes = [suffix for suffix, _, _ in expected]
        assert result.starts.tolist() == [offsets[n] + pos for _, n, pos in expected]
        assert result.bwt.tolist() == [
            strings[n][pos - 1] if pos else -1 for _, n, pos in expected
        ]
        assert result.lcp.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
    assert not list(tmp_path.iterdir())


def test_spans_match_brute_force_on_duplicates_edits_and_frequent_boilerplate(spark):
    rng = random.Random(3)
    base = generate_text(rng, 400)
    licence = generate_text(rng, 62, "bb")[:380]
    intra_doc_repeat = generate_text(rng, 90)
    texts = [
        base,
        base,
        base[:900] + "#" + base[901:],
        f"{intra_doc_repeat}|{generate_text(rng, 30)}|{intra_doc_repeat}",
        "ab" * 500,
        None,
        "",
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {licence} {generate_text(rng, rng.randint(0, 9))}"
        for _ in range(40)
    ]
    at_threshold = generate_text(rng, 99)[:400]
    below_threshold = generate_text(rng, 99)[:399]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "z" * 400,
        "y" * 401,
    ]
    spans = find_repeated_spans(
        make_documents(spark, texts), max_rivals=4, collection_bytes=5000
    )
    assert collect_sorted_tuples(spans) == brute_force_spans(texts, 400)


@pytest.mark.parametrize("length", [1, 13])
def test_spans_match_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(30)] + [
        "c"
    ]
    assert collect_sorted_tuples(
        find_repeated_spans(make_documents(spark, texts), length)
    ) == brute_force_spans(texts, length)


@pytest.mark.parametrize("words", [2, 8, 51])
def test_phrase_spans_match_brute_force(spark, words):
    rng = random.Random(words)
    base = generate_text(rng, 300)
    shared = generate_text(rng, words, "cc")
    below_threshold = generate_text(rng, words - 1, "bb")
    texts = [
        base,
        base,
        base[:900] + "#" + base[901:],
        base.replace(" ", "\n", 70),
        None,
        "",
        " \t",
        shared,
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 60))} {shared}\n{generate_text(rng, rng.randint(0, 60))}"
        for _ in range(30)
    ]
    texts += [
        f"x{shared}",
        f"< {below_threshold} >",
        f"[ {below_threshold} ]",
        "in " * words,
        "on " * (words + 1),
        "up to " * 200,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(10)]
    assert collect_sorted_tuples(
        find_repeated_phrase_spans(make_documents(spark, texts), words)
    ) == brute_force_phrase_spans(texts, words)


def test_finds_repeat_at_end_of_very_long_text(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 100)[:450]
    filler = generate_text(rng, 220_000)
    documents = make_documents(spark, [f"{passage}<{filler}>{passage}", None])
    assert collect_sorted_tuples(
        remove_spans(documents, find_repeated_spans(documents)),
        "doc_id",
        "n_bytes",
        "kept",
    ) == [
        (0, len(filler) + 902, f"<{filler}>".encode()),
        (1, 0, b""),
    ]


def test_dedup_preserves_character_boundaries_and_all_columns(spark):
    # The accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    texts = [
        (1, "x0123456789é!"),
        (2, "y0123456789è?"),
        (3, None),
        (4, "twice the row"),
        (4, "twice the row"),
    ]
    documents = with_clashing_columns(
        table(spark, "documents", [*texts, (None, "0123456789")]), "spans", "row", "a.b"
    )
    deduped = without_repeats(documents, 10)
    assert deduped.columns == documents.columns
    assert Counter((row.doc_id, row.text) for row in deduped.collect()) == Counter(
        [(1, "x!"), (2, "y?"), (3, None), (4, ""), (4, ""), (None, "0123456789")]
    )


def test_empty_table(spark):
    assert without_repeats(make_documents(spark, [])).count() == 0


def test_filter_on_deduplicated_text_evaluates_udf_once(spark, capsys):
    without_repeats(make_documents(spark, ["text"])).filter("text != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
