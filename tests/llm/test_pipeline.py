import random

import corpus_pipeline
from haulsight.llm.tables import read_table
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)


def test_each_stage_removes_only_the_content_it_targets(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(40)}
    passage = generate_text(rng, 51)
    item = generate_text(rng, 15)
    texts |= {
        40: "12345",
        41: None,
        42: texts[0],
        43: texts[1] + " more",
        44: f"{generate_text(rng, 90)} {item}",
    }
    texts |= {
        45: f"{texts[39][:150]}<{passage}",
        46: f"{passage}>{generate_text(rng, 90)}",
        47: passage,
    }
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[5], (None, generate_text(rng, 20), "aa")],
        benchmark=[(1, item)],
    )

    docs = input_docs = with_clashing_columns(
        read_table(spark, data_dir, "documents"), "row", "size", "spans"
    )
    remaining_ids = set(texts)
    for (name, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {42, 43}, {47}, {44}]
    ):
        run_stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        ), name

    expected_texts = {
        doc_id: texts[doc_id].replace(passage, "") for doc_id in remaining_ids
    }
    assert sorted((row.doc_id, row.text, row.n_chars) for row in docs.collect()) == [
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in sorted(remaining_ids)
    ]
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    shares = [sum(row.source == f"s{n}" for row in mix) / len(mix) for n in range(3)]
    assert all(
        abs(share - weight / 8) < 0.06 for share, weight in zip(shares, (5, 2, 1))
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    rng = random.Random(3)
    # Synthetic low-quality text: words of one or two letters.
    over_limit, at_limit, unique = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (51, 50, 60)
    )
    texts = [
        f"one {over_limit} two",
        over_limit,
        f"x {at_limit}",
        f"y {at_limit}",
        f"y {unique}",
        None,
        "is " + "in " * 52 + "it",
    ]
    deduplicated = corpus_pipeline.cut_repeated_passages(
        spark, make_documents(spark, texts), ""
    ).collect()
    expected = {0: "one  two", 2: texts[2], 3: texts[3], 4: texts[4], 6: "is  it"}
    assert {row.doc_id: row.text for row in deduplicated} == expected


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert mix.count() == 0 and mix.columns[-3:] == ["shard", "position", "epoch"]


def test_mixes_all_valid_documents_when_language_and_source_are_null(spark, tmp_path):
    long_text = generate_text(random.Random(2), 200_000)
    mix = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, documents=[(1, long_text), (2, "two words"), (3, "3")]),
    )
    assert sorted((row.doc_id, row.text) for row in mix.collect()) == [
        (1, long_text),
        (2, "two words"),
    ]
