"""A distributed positional inverted index, with phrase and proximity search.

The index is partitioned by document. Each row is a *segment*: the term dictionary and postings for a few
megabytes of text. This keeps posting lists short even for very common terms, and neither indexing nor searching
shuffles any postings. Instead, queries are broadcast in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from haulsight.llm.arrays import (
    BATCH_BYTES,
    HASH_MULTIPLIER,
    to_binary_array,
    split_batches,
    concat_bytes,
    map_to_columns,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    sorted_distinct,
)
from haulsight.llm.staging import stage
from haulsight.llm.tables import select_texts_with_id
from haulsight.llm.words import NOT_ALPHANUMERIC, split_words
from haulsight.operators.rows import union_all

# A batch's last row can push it past BATCH_BYTES, so leave headroom for it to fit in one segment.
SEGMENT_BYTES = 2 * BATCH_BYTES
QUERY_BLOCK_BYTES = 4 * 2**20

_SEGMENT_SCHEMA = """
    doc_ids array<bigint>, doc_lengths array<int>,
    terms binary, term_lengths binary, list_lengths binary, position_gaps binary"""
_MATCH_SCHEMA = "item_id string, item_start int, doc_id bigint, start int, end int"
_CHUNK_CANDIDATES = 2**20
_BYTES_PER_ITEM = 32
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized positional inverted index over a table of documents."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Build an index from ``doc_id`` and ``text`` and write it to the shared staging directory.

        Null text is treated as empty, rows with a null ``doc_id`` are dropped, and duplicate rows are each indexed.
        """
        build_segments = partial(_build_segments, segment_bytes=segment_bytes)
        return cls(
            stage(
                map_to_columns(
                    select_texts_with_id(documents), build_segments, _SEGMENT_SCHEMA
                )
            )
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so it can be reused for future benchmarks."""
        # Rows are megabytes each, so Parquet must be able to close a row group after any row.
        parquet_options = {
            "parquet.block.size": 32 * 2**20,
            "parquet.page.size.row.check.min": 1,
        }
        self.segments.write.options(**parquet_options).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed document."""
        counts = self.segments.select(
            inline(arrays_zip("doc_ids", "doc_lengths")).alias("doc_id", "n_words")
        )
        return counts.withColumn("n_words", col("n_words").cast("bigint"))

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
        once_per_item: bool = False,
    ) -> DataFrame:
        """Find all occurrences of the phrases in ``items``, which has ``item_id`` and ``text`` columns.

        By default, each item is one phrase. With ``window``, each n-gram of that length is a phrase, and shorter
        items are used whole. Items without words produce no phrases. A phrase matches wherever its words appear
        in order within a document, with at most ``slop`` intervening words in total.

        Returns ``item_id`` as a string, ``item_start`` (the phrase's word offset in the item), ``doc_id``, and the
        shortest matching span from each start position as zero-based word offsets ``[start, end)``.

        With ``once_per_item``, a phrase repeated within an item is searched only at its first ``item_start``.
        Otherwise, repetitive text such as a run of zeros yields the cross product of windows and match positions.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("window must be positive and slop must not be negative")
        items = items.select(
            col("item_id").cast("string"), col("text").cast("string")
        ).distinct()
        item_bytes = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
        n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
        if n_blocks > 1:
            items = stage(items)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = (items.filter(block_id == block) for block in range(n_blocks))
        return union_all(
            self._search_block(block, window, slop, once_per_item) for block in blocks
        )

    def _search_block(
        self, items: DataFrame, window: int | None, slop: int, once_per_item: bool
    ) -> DataFrame:
        broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
        search = partial(
            _search_segments,
            items=broadcast_items,
            window=window,
            slop=slop,
            once_per_item=once_per_item,
        )
        matches = stage(map_to_columns(self.segments, search, _MATCH_SCHEMA))
        broadcast_items.unpersist()
        return matches


def _pack(values: np.ndarray) -> bytes:
    """Encode 32-bit integers as four byte planes. The high planes of small values compress to almost nothing."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(planes.as_py(), np.uint8).reshape(4, -1).T.flatten().view("<u4")
    )


def _build_segments(batches, segment_bytes: int) -> Iterator[list]:
    for batch in split_batches(batches, "text", segment_bytes):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        postings = np.sort(
            words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
        )
        terms, term_offsets = concat_bytes(words.vocabulary)
        segment = (
            batch["doc_id"].to_numpy(),
            np.diff(words.offsets).astype(np.int32),
            terms.tobytes(),
            _pack(np.diff(term_offsets)),
            _pack(np.bincount(words.ids)),
            # A negative delta at the start of a posting list wraps around in uint32, as does the decoding cumsum.
            _pack(np.diff(postings & _POSITION_MASK, prepend=0)),
        )
        yield [[value] for value in segment]


class _Phrases(NamedTuple):
    """Tokenized query phrases. Each row of ``words`` holds one phrase's ``vocabulary`` indices, padded with -1."""

    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray

    def without_repeats(self) -> "_Phrases":
        """Deduplicate phrases within each item, keeping the first. Hash matches are verified word by word."""
        rows = np.column_stack([self.items.astype(self.words.dtype), self.words])
        hashes = (
            rows.astype(np.uint64)
            @ np.full(rows.shape[1], HASH_MULTIPLIER, np.uint64).cumprod()
        )
        order = np.argsort(hashes, kind="stable")
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        earlier, later = order[ties], order[ties + 1]
        duplicates = later[(rows[earlier] == rows[later]).all(axis=1)]
        return _Phrases(
            self.vocabulary,
            *(np.delete(column, duplicates, axis=0) for column in self[1:])
        )


def _iter_phrase_groups(texts: pa.Array, window: int | None) -> Iterator[_Phrases]:
    """Yield phrases bucketed by length, so that one long phrase doesn't force padding on all the others."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    item_lengths = np.diff(words.offsets)
    widths = item_lengths if window is None else np.minimum(item_lengths, window)
    length_buckets = np.frexp(widths)[1]
    for bucket in np.unique(length_buckets[widths > 0]):
        counts = np.where(length_buckets == bucket, item_lengths - widths + 1, 0)
        items = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        positions = np.arange(widths[items].max())
        word_ids = words.ids.take(starts[:, None] + positions, mode="clip")
        padded = np.where(positions < widths[items, None], word_ids, -1)
        yield _Phrases(words.vocabulary, padded, items, starts - words.offsets[items])


class _Segment:
    """A decoded segment. ``postings`` concatenates all posting lists as sorted ``term << 32 | position`` keys."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"].flatten().to_numpy()
        self.doc_offsets = lengths_to_offsets(row["doc_lengths"].flatten().to_numpy())
        term_offsets = lengths_to_offsets(_unpack(row["term_lengths"][0]))
        self.terms = to_binary_array(
            np.frombuffer(row["terms"][0].as_py(), np.uint8), term_offsets
        )
        self.list_lengths = _unpack(row["list_lengths"][0]).astype(np.int64)
        self.list_offsets = lengths_to_offsets(self.list_lengths)
        positions = np.cumsum(_unpack(row["position_gaps"][0]), dtype=np.uint32)
        postings = (
            np.repeat(np.arange(len(self.terms)) << _POSITION_BITS, self.list_lengths)
            | positions
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past the segment if none."""
        base_keys = terms << _POSITION_BITS
        return (
            self.postings[np.searchsorted(self.postings, base_keys + min_positions)]
            - base_keys
        )

    def occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase indices, document indices, and document-relative start and end offsets of matches."""
        missing, padding = -2, -1
        term_ids = (
            pc.index_in(phrases.vocabulary, self.terms).fill_null(missing).to_numpy()
        )
        terms = np.append(term_ids, padding)[phrases.words]
        candidates = np.flatnonzero((terms != missing).all(axis=1))
        terms = terms[candidates]
        frequencies = np.append(self.list_lengths, np.iinfo(np.int64).max)[terms]
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")
        for chunk in slice_by_weight(
            frequencies.min(axis=1) * (slop + 1), _CHUNK_CANDIDATES
        ):
            matched, starts = self._intersect(terms[chunk], rarest_first[chunk], slop)
            words = terms[chunk][matched]
            lengths = (words != padding).sum(axis=1)
            ends = self._earliest_ends(words, starts) if slop else starts + lengths
            docs = np.searchsorted(self.doc_offsets, starts, "right") - 1
            valid = (ends <= self.doc_offsets[docs + 1]) & (
                ends - starts <= lengths + slop
            )
            doc_starts = self.doc_offsets[docs[valid]]
            yield candidates[chunk][matched[valid]], docs[valid], starts[
                valid
            ] - doc_starts, ends[valid] - doc_starts

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting posting lists, each shifted back by its term's offset in the phrase."""
        phrases = np.arange(len(terms))
        rarest = terms[phrases, rarest_first[:, 0]]
        positions = (
            self.postings[
                concat_ranges(self.list_offsets[rarest], self.list_lengths[rarest])
            ]
            & _POSITION_MASK
        )
        phrases = np.repeat(phrases, self.list_lengths[rarest])
        starts = (positions - rarest_first[phrases, 0])[:, None] - np.arange(slop + 1)
        candidates = sorted_distinct(
            ((phrases[:, None] << _POSITION_BITS) + starts)[starts >= 0]
        )
        phrases = candidates >> _POSITION_BITS
        starts = candidates & _POSITION_MASK

        for offsets in rarest_first.T[0 if slop else 1 :]:
            if not len(phrases):
                break
            offset = offsets[phrases]
            term = terms[phrases, offset]
            gap = self.next_position(term, starts + offset) - (starts + offset)
            valid = (term < 0) | (gap <= np.where(offset > 0, slop, 0))
            phrases, starts = phrases[valid], starts[valid]
        return phrases, starts

    def _earliest_ends(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ends = starts
        for term in words.T:
            next_ends = (
                np.minimum(self.next_position(term, ends), self.doc_offsets[-1]) + 1
            )
            ends = np.where(term < 0, ends, next_ends)
        return ends


def _search_segments(
    batches, items: Broadcast, window: int | None, slop: int, once_per_item: bool
) -> Iterator[list]:
    item_ids, texts = (column.combine_chunks() for column in items.value.columns)
    phrase_groups = [
        group.without_repeats() if once_per_item else group
        for group in _iter_phrase_groups(texts, window)
    ]
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment(batch.slice(row, 1))
            for phrases in phrase_groups:
                for matched, docs, starts, ends in segment.occurrences(phrases, slop):
                    matched_item_ids = item_ids.take(phrases.items[matched])
                    yield [
                        matched_item_ids,
                        phrases.item_starts[matched],
                        segment.doc_ids[docs],
                        starts,
                        ends,
                    ]
