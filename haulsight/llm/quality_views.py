"""Feature extraction for the two document views used in co-training.

Each view is a set of binary features, with IDs below ``FEATURE_SPACE`` stored as packed 32-bit integers.

* ``content`` describes the text: words, stems, frequent stems, repetition and character class ratios.
* ``metadata`` describes what a crawler can record without parsing the text: source, language, size in
  characters, bytes and lines, and compression ratio.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from haulsight.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    split_batches,
    concat_bytes,
    map_to_columns,
    find_run_boundaries,
    sorted_distinct,
)
from haulsight.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

VIEWS = ("content", "metadata")
FEATURE_SPACE = 2**22

# Thermometer encoding: a value sets one feature per threshold it reaches, so a linear model can fit nonlinear effects.
_FRACTION_THRESHOLDS = np.array(
    [
        0.005,
        0.01,
        0.02,
        0.04,
        0.06,
        0.09,
        0.13,
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
        0.99,
    ]
)
_SIZE_THRESHOLDS = 2.0 ** np.arange(1, 17)
_HASHED_FEATURE_OFFSET = 1024
# Use a word's prefix as its stem, since a small labelled set can't cover every inflected form.
_STEM_BYTES = 5
# A frequent stem is a prefix shared by at least two of a text's words, and by at least the fraction below.
_FREQUENT_STEM_BYTES = range(3, 9)
_FREQUENT_STEM_FRACTION = 0.01
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Zstandard frame overhead, present even for empty input.
_FRAME_BYTES = 9


def extract_views(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and both views for each row, computed from its full ``text``, ``source`` and ``lang``.

    Null text is treated as empty. A null source or language is treated as its own category.
    """

    def hash_category(name: str) -> Column:
        hashed = xxhash64(lit(name), col(name).cast("string"))
        return (
            pmod(hashed, lit(FEATURE_SPACE - _HASHED_FEATURE_OFFSET))
            + _HASHED_FEATURE_OFFSET
        ).alias(name)

    df = documents.select(
        expr("bigint(doc_id)"),
        expr("string(text)"),
        hash_category("source"),
        hash_category("lang"),
    )
    return map_to_columns(
        df, _extract_features, "doc_id bigint, content binary, metadata binary"
    )


def unpack_features(view: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature IDs of all rows and the row index of each."""
    data, offsets = concat_bytes(view)
    return data.copy().view("<u4"), np.repeat(
        np.arange(len(view), dtype=np.int32), np.diff(offsets) // 4
    )


def _extract_features(batches) -> Iterator[list]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in split_batches(batches, "text"):
        data, offsets = concat_bytes(batch["text"])
        texts = [data[start:end] for start, end in pairwise(offsets.tolist())]
        histograms = np.array([np.bincount(text, minlength=256) for text in texts])
        compressed_sizes = np.array(
            [len(compressor.compress(text)) - _FRAME_BYTES for text in texts]
        )
        yield [
            batch["doc_id"],
            _build_content_view(batch["text"], histograms),
            _build_metadata_view(batch, histograms, compressed_sizes),
        ]


def _build_content_view(texts: pa.Array, histograms: np.ndarray) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.diff(words.offsets)
    entries, counts = _hash_word_features(words)
    stems, _ = _hash_word_features(
        words._replace(vocabulary=pc.binary_slice(words.vocabulary, 0, _STEM_BYTES))
    )

    rows = entries // FEATURE_SPACE
    repeat_ratio = (n_words - np.bincount(rows, minlength=len(texts))) / np.maximum(
        n_words, 1
    )
    simpson_index = np.bincount(rows, counts * (counts - 1.0), len(texts)) / np.maximum(
        n_words * (n_words - 1.0), 1
    )
    ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
        for chars in _CHARACTER_CLASSES
    ]
    ratios += [n_words / n_bytes, repeat_ratio, simpson_index]
    return _packed(
        len(texts),
        [ratio[:, None] >= _FRACTION_THRESHOLDS for ratio in ratios],
        entries,
        stems,
        *_hash_frequent_stems(words)
    )


def _hash_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed words, encoded as ``row * FEATURE_SPACE + feature``, and their counts."""
    features = (
        words.hashes() % np.uint64(FEATURE_SPACE - _HASHED_FEATURE_OFFSET)
    ).view(np.int64) + _HASHED_FEATURE_OFFSET
    n_words = np.diff(words.offsets)
    entries = np.sort(
        np.repeat(np.arange(len(n_words)) * FEATURE_SPACE, n_words) + features
    )
    bounds = find_run_boundaries(entries)
    return entries[bounds[:-1]], np.diff(bounds)


def _hash_frequent_stems(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the texts' frequent stems for each prefix length, encoded as ``row * FEATURE_SPACE + feature``.

    A long text contains almost any stem, so the frequency threshold separates its topics from passing mentions.
    Sorting a text's words once makes those with a common prefix adjacent, for every prefix length.
    """
    data, offsets = concat_bytes(words.vocabulary)
    positions = offsets[:-1, None] + np.arange(8)
    prefix_bytes = np.where(
        positions < offsets[1:, None], data.take(positions, mode="clip"), np.uint8(0)
    )
    prefixes, ranks = np.unique(
        prefix_bytes.view(">u8").ravel().astype(np.uint64), return_inverse=True
    )
    n_words = np.diff(words.offsets)
    sorted_keys = np.sort(
        np.repeat(np.arange(len(n_words)) << 32, n_words) | ranks[words.ids]
    )
    bounds = find_run_boundaries(sorted_keys)
    rows, ranks = np.divmod(sorted_keys[bounds[:-1]], 2**32)
    for length in _FREQUENT_STEM_BYTES:
        hashes = (
            (prefixes >> np.uint64(64 - 8 * length)) * np.uint64(HASH_MULTIPLIER)
            >> np.uint64(32)
        ).view(np.int64)
        entries = (
            rows * FEATURE_SPACE
            + (
                hashes % (FEATURE_SPACE - _HASHED_FEATURE_OFFSET)
                + _HASHED_FEATURE_OFFSET
            )[ranks]
        )
        runs = find_run_boundaries(entries)
        min_counts = np.maximum(2, _FREQUENT_STEM_FRACTION * n_words)[rows[runs[:-1]]]
        yield entries[runs[:-1]][np.diff(bounds[runs]) >= min_counts]


def _build_metadata_view(
    batch: pa.RecordBatch, histograms: np.ndarray, compressed_sizes: np.ndarray
) -> pa.Array:
    n_bytes = histograms.sum(axis=1)
    n_chars = n_bytes - histograms[:, 0x80:0xC0].sum(axis=1)
    n_lines = histograms[:, ord("\n")] + 1
    indicators = [
        size[:, None] >= _SIZE_THRESHOLDS
        for size in (n_chars, n_lines, n_chars / n_lines)
    ]
    indicators += [
        (size / np.maximum(n_bytes, 1))[:, None] >= _FRACTION_THRESHOLDS
        for size in (n_bytes - n_chars, compressed_sizes)
    ]
    row_offsets = np.arange(len(batch)) * FEATURE_SPACE
    return _packed(
        len(batch),
        indicators,
        *(row_offsets + batch[name].to_numpy() for name in ("source", "lang"))
    )


def _packed(
    n_rows: int, indicators: list[np.ndarray], *hashed_entries: np.ndarray
) -> pa.Array:
    """Pack each row's threshold indicators and hashed features, the latter given as ``row * FEATURE_SPACE + feature``."""
    rows, features = np.hstack(indicators).nonzero()
    entries = sorted_distinct(
        np.concatenate([rows * FEATURE_SPACE + features, *hashed_entries])
    )
    offsets = np.searchsorted(entries, np.arange(n_rows + 1) * FEATURE_SPACE)
    return to_binary_array((entries % FEATURE_SPACE).astype("<u4"), offsets)
