"""The low-quality and toxic texts in these tests are synthetic."""

import random

import pytest

from haulsight.llm.quality import CoTrainingConfig, QualityModel, score_quality
from haulsight.llm.quality_views import extract_views
from haulsight.llm.staging import stage
from tests.building import records, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

INSULTS = ["blockhead", "nitwit", "dunce", "oaf"]


def test_reloaded_model_classifies_held_out_documents(spark, tmp_path):
    rng = random.Random(1)
    texts, labels = [], []
    for doc_id in range(900):
        tokens, good, toxic = (
            words(rng, rng.randint(20, 200)),
            rng.random() > 0.2,
            rng.random() < 0.15,
        )
        if not good:
            tokens = rng.choice(
                [
                    [f"{word}###" for word in tokens],
                    tokens[:2] * 60,
                    [word.upper() for word in tokens],
                ]
            )
        texts.append(" ".join(tokens + rng.sample(INSULTS, 2 * toxic)))
        labels.append((doc_id, int(good), int(toxic)))
    features = stage(extract_views(make_documents(spark, texts)))
    model = QualityModel.learn(
        features,
        table(spark, "labels", labels[:400]),
        CoTrainingConfig(max_labelled=300, offers=40),
    )
    model.save(spark, f"{tmp_path}/model")
    scores = collect_sorted_tuples(
        QualityModel.load(spark, f"{tmp_path}/model").score(features),
        "doc_id",
        "quality",
        "toxic",
        "keep",
    )

    held_out = list(zip(scores[400:], labels[400:]))
    assert sum(
        score[3] == (good and not toxic) for score, (_, good, toxic) in held_out
    ) >= 0.98 * len(held_out)
    for label_index in (1, 2):
        assert (
            sum(
                (score[label_index] - expected[label_index]) ** 2
                for score, expected in held_out
            )
            / len(held_out)
            < 0.02
        )


def test_co_training_learns_signal_absent_from_labelled_data(spark):
    """Labelled spam has one source and mentions pills; unlabelled spam from that source and a new one mentions watches."""
    rng = random.Random(2)

    def make_rows(first_id, count, source, suffix=""):
        return [
            (first_id + n, f"{generate_text(rng, 60)} {suffix}", "aa", source)
            for n in range(count)
        ]

    labelled = make_rows(0, 100, "library", "lamps") + make_rows(
        100, 100, "farm", "pills"
    )
    corpus = (
        labelled
        + make_rows(200, 100, "library")
        + make_rows(300, 100, "farm", "watch")
        + make_rows(400, 20, "new", "watch")
    )
    features = stage(
        extract_views(table(spark, "documents", corpus + make_rows(420, 20, "new")))
    )
    labels = table(
        spark, "labels", [(doc_id, int(doc_id < 100), None) for doc_id, *_ in labelled]
    )

    def compute_score_gap(exchanges):
        model = QualityModel.learn(
            features,
            labels,
            CoTrainingConfig(exchanges=exchanges, offers=100, confidence=0.9),
        )
        scores = [
            score
            for _, score in collect_sorted_tuples(
                model.score(features), "doc_id", "quality_by_content"
            )
        ]
        return (sum(scores[420:]) - sum(scores[400:420])) / 20

    assert (
        abs(compute_score_gap(exchanges=0)) < 0.2
        and compute_score_gap(exchanges=2) > 0.7
    )


def test_toxicity_distinguishes_repeated_stem_from_single_mention(spark):
    """Every text contains its own unique variants of the stem, but only toxic texts use it more than once."""
    rng = random.Random(4)
    labels = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(300)]
    mentions = [
        [f"blockhead{doc_id}x{n}" for n in range(1 + 2 * toxic)]
        for doc_id, _, toxic in labels
    ]
    texts = [
        " ".join(words(rng, rng.randint(40, 150)) + variants) for variants in mentions
    ]
    scores = score_quality(
        make_documents(spark, texts),
        table(spark, "labels", labels[:200]),
        CoTrainingConfig(exchanges=0),
    )
    assert [
        round(toxic) for _, toxic in collect_sorted_tuples(scores, "doc_id", "toxic")
    ][200:] == [row[2] for row in labels[200:]]


def test_feature_views_are_independent_of_partitioning(spark):
    docs = make_documents(
        spark, ["ab ab abc", "ab", None, "abcdefghi abcdefghj", "", "élan élans", "!"]
    )
    assert collect_sorted_tuples(
        extract_views(docs.coalesce(1))
    ) == collect_sorted_tuples(extract_views(docs.repartition(16, "doc_id")))


def test_document_and_label_edge_cases(spark):
    long_text = generate_text(random.Random(3), 300_000)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        table(spark, "documents", docs), "quality", "content", "keep"
    )
    labels = [
        (1, 1, None),
        (2, 1, 0),
        (2, 1, 1),
        (4, None, None),
        (None, 0, 1),
        (77, 0, 1),
    ]
    scores = records(
        score_quality(
            docs, with_clashing_columns(table(spark, "labels", labels), "text")
        )
    )
    assert len(scores) == 6
    assert all(
        row["quality"] > 0.5 and row["toxic"] == pytest.approx(0.5) and row["keep"]
        for row in scores
    )


def test_empty_tables(spark):
    assert (
        score_quality(
            make_documents(spark, []), table(spark, "labels", [(1, 1, 0)])
        ).count()
        == 0
    )
    unlabelled = score_quality(
        make_documents(spark, ["text"]), table(spark, "labels", [])
    )
    assert collect_sorted_tuples(unlabelled, "quality", "toxic", "keep") == [
        (0.5, 0.5, True)
    ]
