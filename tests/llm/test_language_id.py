import math
import random
from collections import Counter

import numpy as np
import pytest

from haulsight.llm.language_id import LanguageProfiles, letter_bits
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    return LanguageProfiles.learn(
        table(
            spark, "documents", [*examples, (98, None, "aa"), (99, "unlabelled", None)]
        )
    )


def predictions(spark, profiles, texts):
    predicted = make_documents(spark, texts).select(
        "doc_id", profiles.predict("text").alias("found")
    )
    return [
        row[1:] for row in collect_sorted_tuples(predicted.select("doc_id", "found.*"))
    ]


def reference_profile(text):
    normalized = (
        " "
        + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split())
        + " "
    )
    counts = Counter(
        normalized[i : i + 3]
        for i in range(len(normalized) - 2)
        if normalized[i + 1] != " "
    )
    profile = np.zeros(2048, np.int64)
    for trigram, count in counts.items():
        signs = [
            np.roll(1 - 2 * letter_bits(ord(c), 2048).astype(int), 2 - i)
            for i, c in enumerate(trigram)
        ]
        profile += round(math.sqrt(count)) * signs[0] * signs[1] * signs[2]
    return profile


def test_prototypes_and_scores_match_reference(spark, profiles, examples):
    prototype = sum(
        reference_profile(text) for _, text, lang in examples if lang == "bb"
    )
    assert profiles.languages == ("aa", "bb", "cc")
    assert profiles.prototypes[1].tolist() == prototype.tolist()
    text = "Zürsch, 12 achach achach... BERöd!"
    text_profile = reference_profile(text)
    cosine = (
        text_profile
        @ prototype
        / np.linalg.norm(text_profile)
        / np.linalg.norm(prototype)
    )
    assert predictions(spark, profiles, ["", text, "kalo"])[1] == (
        "bb",
        pytest.approx(cosine),
    )


def test_scores_match_reference_for_large_character_set(spark):
    rng = random.Random(4)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(length))
        for length in [5000, *[30] * 60]
    ]
    profiles = LanguageProfiles.learn(
        table(spark, "documents", [(0, text, "zh") for text in texts])
    )
    vectors = np.array([reference_profile(text) for text in texts])
    cosines = (
        vectors
        @ vectors.sum(axis=0)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors.sum(axis=0))
    )
    assert [score for _, score in predictions(spark, profiles, texts)] == pytest.approx(
        cosines.clip(0), abs=1e-8
    )


def test_reloaded_model_classifies_held_out_short_texts(spark, profiles, tmp_path):
    profiles.save(spark, f"{tmp_path}/profiles")
    rng = random.Random(2)
    expected = list(SYLLABLES) * 200
    reloaded = LanguageProfiles.load(spark, f"{tmp_path}/profiles")
    assert [
        lang
        for lang, _ in predictions(
            spark, reloaded, [generate_text(rng, 4, lang) for lang in expected]
        )
    ] == expected


def test_prediction_edge_cases(spark, profiles):
    rng = random.Random(3)
    mixed_language_text = (
        generate_text(rng, 2_000, "aa") + " " + generate_text(rng, 200_000, "cc")
    )
    results = predictions(
        spark, profiles, [None, "", "12 + 3 = 15 _", mixed_language_text]
    )
    assert results[:3] == [("und", 0.0)] * 3 and results[3][0] == "cc"
    assert predictions(spark, profiles, []) == []
    assert predictions(
        spark, LanguageProfiles.learn(make_documents(spark, [])), ["kalo"]
    ) == [("und", 0.0)]
    tied_profiles = LanguageProfiles.learn(
        table(spark, "documents", [(1, "same", "y"), (2, "same", "x")])
    )
    assert predictions(spark, tied_profiles, ["same"]) == [("x", 1.0)]


def test_filter_rejects_unknown_scripts_and_preserves_columns_and_duplicates(
    spark, profiles
):
    docs = [
        (1, "kalomi tanu"),
        (1, "kalomi tanu"),
        (None, "рато нику"),
        (2, "Ka."),
        (4, "42"),
        (5, None),
    ]
    docs.append((3, "καλημέρα κόσμε, τι κάνεις σήμερα"))
    docs = with_clashing_columns(
        table(spark, "documents", docs), "found", "row", "score"
    )
    filtered = profiles.keep_recognised(docs)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered.collect()) == [0, 1, 1, 2]
    assert profiles.keep_recognised(docs, ("cc",)).count() == 1
