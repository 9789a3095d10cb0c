import random

import pyarrow as pa

from haulsight.llm import fingerprints
from haulsight.llm.arrays import HASH_MULTIPLIER
from haulsight.llm.fingerprints import (
    compare,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


def compute_fingerprints(spark, texts):
    docs = with_clashing_columns(make_documents(spark, texts), "fingerprint")
    return [
        digest
        for _, digest in collect_sorted_tuples(
            docs.select("doc_id", fingerprint("text").alias("found"))
        )
    ]


def reference_fingerprint(data: bytes) -> str:
    def hash_bytes(chunk):
        return (
            sum(
                byte * pow(HASH_MULTIPLIER, i + 1, 2**64)
                for i, byte in enumerate(chunk)
            )
            % 2**64
        )

    def find_trigger_points(block_size):
        return [
            end
            for end in range(7, len(data))
            if hash_bytes(data[end - 7 : end]) <= (2**64 - 1) // block_size
        ]

    def build_signature(block_size):
        cut_points = [0, *find_trigger_points(block_size), len(data)]
        bounds = []
        last_seen = {}
        repeat_start = None
        for start, end in zip(cut_points, cut_points[1:]):
            is_repeat = (
                start - last_seen.get(data[start:end], -block_size - 1) <= block_size
            )
            last_seen[data[start:end]] = start
            if not is_repeat or repeat_start is None:
                repeat_start = start if is_repeat else None
                bounds.append(start)
            elif (start - repeat_start) // block_size > (
                bounds[-1] - repeat_start
            ) // block_size:
                bounds.append(start)
        bounds.append(len(data))
        chunks = [
            data[start:end] for start, end in zip(bounds, bounds[1:]) if end > start
        ]
        return bytes(
            fingerprints._BASE64_ALPHABET[
                (hash_bytes(c) + len(c)) * HASH_MULTIPLIER % 2**64 >> 58
            ]
            for c in chunks
        ).decode()

    block_size = 3
    while block_size * 64 < len(data):
        block_size *= 2
    while block_size > 3 and len(find_trigger_points(block_size)) < 32:
        block_size //= 2
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def test_batch_fingerprints_match_reference():
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "1234567",
        "abc" * 400,
        "",
        *(generate_text(rng, count, "bb") for count in (2, 30, 31, 200, 700)),
    ]
    expected = [reference_fingerprint(text.encode()) for text in texts]
    assert fingerprints._fingerprint_batch(pa.array(texts)).to_pylist() == expected


def test_repetitive_text_fingerprints_match_reference():
    rng = random.Random(6)
    texts = [
        f"{generate_text(rng, rng.randint(1, 5))} " * 150
        + generate_text(rng, rng.choice([0, 90]))
        for _ in range(12)
    ]
    texts += ["", texts[-1], texts[-1]]
    expected = [reference_fingerprint(text.encode()) for text in texts]
    assert fingerprints._fingerprint_batch(pa.array(texts)).to_pylist() == expected


def test_detects_changed_suffix_after_repetitive_prefix():
    rng = random.Random(7)
    for _ in range(100):
        # Synthetic low-quality text: two words repeated, with prose in the final third.
        prefix = (f"{generate_text(rng, 2)} " * 1000)[:4000]
        texts = [prefix + generate_text(rng, 500)[:2000] for _ in range(2)]
        digests = fingerprints._fingerprint_batch(pa.array(texts)).to_pylist()
        assert compare(*digests) < 0.9
        for block_size, signature, _ in (digest.split(":") for digest in digests):
            assert len(signature) < 2 * 6000 / int(block_size)


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(2)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(2)
        )
        row = list(range(len(right) + 1))
        for i, left_char in enumerate(left, 1):
            prev_row, row = row, [i]
            for j, right_char in enumerate(right):
                row.append(
                    prev_row[j]
                    if left_char == right_char
                    else 1 + min(row[-1], prev_row[j + 1])
                )
        assert edit_distance(left, right) == row[-1]


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(3)
    text = generate_text(rng, 900)
    other_text = generate_text(rng, 900)
    variants = [
        text,
        "new " + text,
        text[:4000] + other_text[:1400],
        text[:2000] + other_text[:3400],
        other_text,
        text * 9,
    ]
    digests = compute_fingerprints(spark, [text, *variants])
    identical, prefixed, small_edit, large_edit, unrelated, much_longer = (
        compare(digests[0], other) for other in digests[1:]
    )
    assert (
        1
        == identical
        >= prefixed
        > 0.9
        > small_edit
        > large_edit
        > unrelated
        == much_longer
        == 0
    )


def test_adjacent_block_sizes_are_compared_at_common_block_size(spark):
    text = generate_text(random.Random(4), 1000)
    short_digest, long_digest = compute_fingerprints(spark, [text[:3000], text[:4800]])
    assert (short_digest.split(":")[0], long_digest.split(":")[0]) == ("48", "96")
    assert (
        compare(short_digest, long_digest) == compare(long_digest, short_digest) > 0.6
    )


def test_text_and_fingerprint_edge_cases(spark):
    long_text = generate_text(random.Random(5), 300_000)
    null, empty, original, edited = compute_fingerprints(
        spark, [None, "", long_text, long_text[:-60_000] + long_text[:60_000]]
    )
    assert null == empty == "3::"
    assert 0.8 < compare(original, edited) < 1
    assert compute_fingerprints(spark, []) == []
    pairs = make_df(
        spark,
        "n int, one string, other string",
        [(0, "3::", "3::"), (1, None, "3::"), (2, "x:y", "3::")],
    )
    assert collect_sorted_tuples(
        pairs.select("n", fingerprint_similarity("one", "other").alias("near"))
    ) == [(0, 1.0), (1, None), (2, None)]
