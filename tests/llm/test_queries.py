"""Tests for the text queries on the sample tables."""

import hashlib
import html
import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from haulsight.llm import queries
from haulsight.llm.quality import score_quality
from haulsight.llm.tables import SCHEMAS, read_table
from tests.building import records, collect_sorted_tuples
from tests.llm.corpus import generate_text, write_tables
from tests.llm.test_substring_dedup import brute_force_phrase_spans, brute_force_spans


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.01")


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_components", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.get_reference_sql(name))
        result = getattr(queries, name)(spark, data_dir)
        assert result.columns == expected.columns and collect_sorted_tuples(
            result
        ) == sorted(expected.fetchall())


def test_repeated_substrings_match_brute_force(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.001")
    documents = read_rows(data_dir, "documents")
    spans = defaultdict(list)
    for doc_index, start, end in brute_force_spans(
        [row["text"] for row in documents], 400
    ):
        spans[doc_index].append((start, end))
    phrase_bytes = Counter()
    for doc_index, start, end in brute_force_phrase_spans(
        [row["text"] for row in documents], 51
    ):
        phrase_bytes[doc_index] += end - start
    expected = []
    for doc_index, row in enumerate(documents):
        deduped = bytearray(data := row["text"].encode())
        for start, end in reversed(spans[doc_index]):
            del deduped[start:end]
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduped),
                len(spans[doc_index]),
                digest,
                phrase_bytes[doc_index],
            )
        )
    assert collect_sorted_tuples(
        queries.repeated_substrings(spark, data_dir)
    ) == sorted(expected)


def test_phrase_over_fifty_words_is_reported_even_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(5)
    shared = generate_text(rng, 51)
    fifty_words = generate_text(rng, 50)
    texts = [
        f"one {shared} two",
        f"three {shared}",
        f"x {fifty_words}",
        f"y {fifty_words}",
        generate_text(rng, 200),
        None,
    ]
    result = queries.repeated_substrings(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_tuples(result, "doc_id", "n_removed", "n_phrase_bytes") == [
        (doc_id, 0, len(shared) if doc_id < 2 else 0) for doc_id in range(len(texts))
    ]


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, data_dir)) == sorted(
        expected
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, data_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = records(queries.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(true_langs)
        and len(is_correct) > 150
        and sum(is_correct) >= 0.98 * len(is_correct)
    )


def test_every_turn_is_rendered(spark, data_dir):
    rendered = {
        row["conv_id"]: row
        for row in records(queries.formatted_conversations(spark, data_dir))
    }
    assert all(
        turn["text"] in rendered[turn["conv_id"]]["text"]
        for turn in read_rows(data_dir, "conversations")
    )
    assert {row["roles"][-1] for row in rendered.values()} == {"assistant"}


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_dir):
    source_by_doc = {
        row["doc_id"]: row["source"] for row in read_rows(data_dir, "documents")
    }
    sampled_sizes = Counter()
    targets = {}
    max_doc_sizes = Counter()
    for row in (usage := records(queries.source_mix(spark, data_dir))):
        source = source_by_doc[row["doc_id"]]
        sampled_sizes[source] += row["taken"]
        targets[source], max_doc_sizes[source] = row["target"], max(
            max_doc_sizes[source], row["size"]
        )
        assert row["taken"] <= 3 * row["size"]
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in usage)
    ) and len(usage) == len(source_by_doc)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_quality_and_toxicity_accuracy_on_held_out_labels(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    scores = score_quality(
        read_table(spark, data_dir, "documents"), labels.filter("doc_id % 4 > 0")
    )
    scores_by_id = {row["doc_id"]: row for row in records(scores)}
    held_out = records(labels.filter("doc_id % 4 = 0"))
    for label, min_accuracy in (("quality", 0.97), ("toxic", 0.93)):
        assert sum(
            round(scores_by_id[row["doc_id"]][label]) == row[label] for row in held_out
        ) >= min_accuracy * len(held_out)
