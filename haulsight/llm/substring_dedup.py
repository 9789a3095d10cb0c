"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A *window* is a ``length``-byte substring of a document. It is repeated if the suffix starting at its position shares
a ``length``-byte prefix with a neighbour in the suffix array. A single corpus-wide suffix array can't be built in
parallel, so windows are partitioned into many collections, with identical windows always in the same one:

1. A window's *anchor* is its minimizer: the substring of ``length - reach + 1`` bytes with the smallest hash. It
   depends only on the window's bytes. Consecutive windows that share an anchor form a *passage*.
2. Passages with a unique anchor contain no repeated windows and are filtered out. Identical passages are marked
   as fully repeated and deduplicated, so only one representative is processed further.
3. The remaining passages are partitioned by anchor. Each task sorts their suffixes column by column
   (:mod:`haulsight.llm.collection_bwt`) and finds repeats from the longest common prefixes (LCP).
4. If an anchor has too many distinct passages, as with licence boilerplate, they are partitioned again using
   longer anchors.

A *phrase* is a word n-gram. Phrases shorter than a window are rare, so they are counted directly. A search for
phrases of any byte length first applies steps 1 and 2 to words instead of bytes, then counts the remaining phrases.

Passages and phrases are considered equal if 128 bits of their hashes match. All other comparisons are bytewise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from haulsight.llm.arrays import (
    RollingHash,
    byte_lengths,
    split_batches,
    concat_bytes,
    map_to_columns,
    map_to_tuples,
    lengths_to_offsets,
    find_run_boundaries,
    sorted_distinct,
    iter_rows,
)
from haulsight.llm.collection_bwt import sort_suffixes
from haulsight.llm.staging import stage
from haulsight.llm.tables import select_texts_with_id
from haulsight.llm.words import WHITE_SPACE
from haulsight.operators.rows import union_all

MIN_REPEAT_BYTES = 400
PHRASE_WORDS = 51
MAX_ANCHOR_VARIANTS = 512
COLLECTION_BYTES = 2 * 2**20

_MAX_MINIMIZER_WINDOW = 128
_MINIMIZER_WINDOW_DIVISOR = 12
_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
_PASSAGE_SCHEMA = "anchor bigint, digest bigint, doc_id bigint, base int, start int, windows int, lead int, copies int"
_CANDIDATE_SCHEMA = (
    "anchor bigint, doc_id bigint, start int, lead int, data binary, crowded boolean"
)
_RUN_SCHEMA = "doc_id bigint, start int, windows int"
_PHRASE_SCHEMA = (
    "high bigint, low bigint, doc_id bigint, start int, end int, copies int"
)
_WORD_PASSAGE_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, start int, end int, copies int"
)
_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    reach: int
    max_rivals: int
    collection_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return self.length - self.reach + 1


def find_repeated_spans(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    max_rivals: int = MAX_ANCHOR_VARIANTS,
    collection_bytes: int = COLLECTION_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Find the maximal byte spans covered by ``length``-byte substrings that occur more than once.

    Returns ``doc_id`` and the UTF-8 byte offsets ``start`` and ``end`` (exclusive). All occurrences are included:
    the first one, overlapping ones and repeats within a document. Substrings never cross document boundaries, so
    null, empty and short texts have no spans. Duplicate rows count as separate occurrences. Rows with a null
    ``doc_id`` are ignored.

    If ``words`` is set, repeats of that many whitespace-delimited words also count, regardless of byte length.

    Anchors with more than ``max_rivals`` distinct passages are partitioned further, and each task sorts about
    ``collection_bytes`` at a time. Neither setting affects the result. Tasks write temporary files to the shared
    directory, which must be accessible to PyArrow.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if words is not None and words < 2:
        raise ValueError("words must be at least 2")
    texts = _to_binary_texts(documents)
    search = _SearchConfig(
        length,
        min(_MAX_MINIMIZER_WINDOW, length // 2 + 1),
        max_rivals,
        collection_bytes,
    )
    spans = _find_repeated_windows(texts, search).withColumn(
        "end", col("start") + col("windows") + (length - 1)
    )
    if words:
        spans = spans.drop("windows").unionByName(
            _find_repeated_phrases(texts, words, length)
        )
    return _merge_overlapping_spans(spans)


def find_repeated_phrase_spans(
    documents: DataFrame, words: int = PHRASE_WORDS
) -> DataFrame:
    """Find the maximal byte spans covered by repeated phrases of ``words`` whole words.

    Words are delimited by whitespace, which must also match. See :func:`find_repeated_spans` for the output
    columns and for which occurrences and rows are included.
    """
    if words < 2:
        raise ValueError("words must be at least 2")
    texts = _to_binary_texts(documents)
    passages = _find_shared_anchor_passages(
        texts, partial(_split_into_word_passages, words=words), _WORD_PASSAGE_SCHEMA
    )
    first = F.min(struct("doc_id", "start", "end")).alias("first")
    variants = stage(
        passages.groupBy("anchor", "digest").agg(F.sum("copies").alias("copies"), first)
    )
    duplicates = passages.join(
        variants.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )

    shared_anchors = stage(variants.groupBy("anchor").count().filter("count > 1"))
    candidate_spans = _group_spans_by_document(
        variants.join(shared_anchors, "anchor", "left_semi").select("first.*")
    )
    slices_sql = "transform(spans, s -> struct(s.start AS base, substring(data, s.start + 1, s.end - s.start) AS data))"
    candidates = texts.join(candidate_spans, "doc_id").select(
        "doc_id", inline(expr(slices_sql))
    )
    return _merge_overlapping_spans(
        duplicates.select("doc_id", "start", "end").unionByName(
            _find_repeated_phrases(candidates, words, math.inf)
        )
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each row. Returns ``doc_id``, ``n_bytes``, sorted ``spans`` and the ``kept`` bytes.

    Null text is treated as empty. A span may end inside a multibyte character, so ``kept`` may not be valid UTF-8.
    """
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("binary"), lit(b"")).alias("data")
    )
    return texts.join(_group_spans_by_document(spans), "doc_id", "left").select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        arrow_udf(_remove_span_bytes, "binary")("data", "spans").alias("kept"),
    )


def without_repeats(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES, words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, leaving other columns unchanged.

    A character is removed if any of its bytes is in a span. Fully repeated text becomes empty; nulls are preserved.
    """
    rows = documents.select("doc_id", struct("*").alias("row"))
    with_spans = rows.join(
        _group_spans_by_document(find_repeated_spans(documents, length, words=words)),
        "doc_id",
        "left",
    )
    # Marked nondeterministic to block pushdown of filters on the new text, which would rerun the UDF in a second Python worker.
    remove_spans_udf = arrow_udf(_remove_span_characters, "binary").asNondeterministic()
    deduplicated_text = remove_spans_udf(col("row.text").cast("binary"), "spans").cast(
        "string"
    )
    return with_spans.select(
        col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


def _to_binary_texts(documents: DataFrame) -> DataFrame:
    return select_texts_with_id(documents).selectExpr(
        "doc_id", "0 AS base", "binary(text) AS data"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_span", when(col("start") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens_span").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    grouped = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    # A shuffle hash join with the small span lists as the build side avoids sorting the texts.
    return stage(grouped).hint("shuffle_hash")


def _split_around_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, doc_spans in zip(texts, spans.to_pylist()):
        data = text.as_py()
        bounds = [
            0,
            *(span[field] for span in doc_spans or () for field in ("start", "end")),
            None,
        ]
        yield (
            None
            if data is None
            else [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )


def _remove_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (b"".join(segments) for segments in _split_around_spans(texts, spans)),
        pa.binary(),
    )


def _remove_span_characters(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def join_segments(segments: list[bytes]) -> bytes:
        return (
            segments[0]
            if len(segments) == 1
            else "".join(
                segment.decode(errors="ignore") for segment in segments
            ).encode()
        )

    return pa.array(
        (
            segments and join_segments(segments)
            for segments in _split_around_spans(texts, spans)
        ),
        pa.binary(),
    )


def _find_repeated_phrases(texts: DataFrame, words: int, length: float) -> DataFrame:
    """Find the spans of repeated phrases shorter than ``length`` bytes. The window search covers longer ones."""
    phrases = stage(
        map_to_columns(
            texts,
            partial(_hash_short_phrases, words=words, length=length),
            _PHRASE_SCHEMA,
        )
    )
    counts = phrases.groupBy("high", "low").agg(F.sum("copies").alias("copies"))
    repeated = phrases.join(
        stage(counts.filter("copies > 1")), ["high", "low"], "left_semi"
    )
    return repeated.select("doc_id", "start", "end")


def _find_word_boundaries(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated, space-terminated texts, their offsets, and alternating word start and end offsets."""
    data = b" ".join([*texts.fill_null(b"").to_pylist(), b""])
    word_bounds = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(_IS_WORD_BYTE), bool), prepend=False)
    )
    return data, lengths_to_offsets(byte_lengths(texts) + 1), word_bounds


def _hash_short_phrases(batches, words: int, length: float) -> Iterator[list]:
    """Hash each phrase shorter than ``length`` bytes. ``high`` and ``low`` are the two halves of the hash.

    Consecutive identical phrases, as in a run of one word, are collapsed into one row and counted in ``copies``.
    """
    for batch in split_batches(batches, "data"):
        data, offsets, word_bounds = _find_word_boundaries(batch["data"])
        ends = word_bounds[2 * words - 1 :: 2]
        starts = word_bounds[::2][: len(ends)]
        short_indices = np.flatnonzero(ends - starts < length)
        rows = np.searchsorted(offsets, starts[short_indices], "right") - 1
        within_text = ends[short_indices] < offsets[rows + 1]
        short_indices = short_indices[within_text]
        rows = rows[within_text]
        if len(short_indices):
            starts = starts[short_indices]
            ends = ends[short_indices]
            phrases = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
            high, low = (
                np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, phrases)), np.int64)
                .reshape(-1, 2)
                .T
            )
            run_bounds = find_run_boundaries(
                rows, high, low, short_indices - np.arange(len(short_indices))
            )
            doc_offsets = offsets[rows] - batch["base"].to_numpy()[rows]
            columns = high, low, batch["doc_id"].to_numpy()[rows], starts - doc_offsets
            yield [
                *(column[run_bounds[:-1]] for column in columns),
                (ends - doc_offsets)[run_bounds[1:] - 1],
                np.diff(run_bounds),
            ]


def _split_into_word_passages(batches, words: int) -> Iterator[list]:
    """Split texts into passages, anchoring each phrase on its half-length n-gram with the smallest hash.

    In periodic text, one row spans ``copies`` consecutive identical passages.
    """
    hasher, anchor_words = RollingHash(), words // 2
    for batch in split_batches(batches, "data"):
        data, offsets, word_bounds = _find_word_boundaries(batch["data"])
        word_starts = word_bounds[::2]
        word_ends = word_bounds[1::2]
        word_rows = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(word_starts, offsets))
        )
        phrase_indices = np.flatnonzero(
            word_rows[: 1 - words] == word_rows[words - 1 :]
        )
        if len(phrase_indices):
            hasher.load(np.frombuffer(data, np.uint8))
            hashes = hasher.spans(
                word_starts[: len(word_rows) - anchor_words + 1],
                word_ends[anchor_words - 1 :],
            )
            anchor_positions = _find_minimizer_positions(
                hashes, words - anchor_words + 1
            )
            bounds = find_run_boundaries(anchor_positions[phrase_indices])
            first_phrases = phrase_indices[bounds[:-1]]
            last_phrases = phrase_indices[bounds[1:] - 1]
            rows = word_rows[first_phrases]
            starts = word_starts[first_phrases]
            ends = word_ends[last_phrases + words - 1]

            passages = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, passages), np.uint64
            ).view(np.int64)
            anchors, run_bounds = hashes[anchor_positions[first_phrases]].view(
                np.int64
            ), find_run_boundaries(rows, digests)
            columns = (
                anchors,
                digests,
                batch["doc_id"].to_numpy()[rows],
                starts - offsets[rows],
            )
            yield [
                *(column[run_bounds[:-1]] for column in columns),
                (ends - offsets[rows])[run_bounds[1:] - 1],
                np.diff(run_bounds),
            ]


def _find_repeated_windows(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Find runs of repeated windows. Each row of ``texts`` holds the ``data`` at offset ``base`` of ``doc_id``."""
    passages = _find_shared_anchor_passages(
        texts, partial(_split_into_passages, search=search), _PASSAGE_SCHEMA
    )
    first = F.min(struct("doc_id", "base", "start", "windows", "lead")).alias("first")
    variants = stage(
        passages.groupBy("anchor", "digest").agg(F.sum("copies").alias("copies"), first)
    )
    duplicates = passages.join(
        variants.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )
    runs = [duplicates.selectExpr("doc_id", "start", "windows * copies AS windows")]
    if search.reach == 1:
        return runs[0]

    candidates = _extract_candidate_passages(texts, variants, search)
    partitioned = (
        candidates.filter("NOT crowded")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    folder = texts.sparkSession.sparkContext.getCheckpointDir()
    runs.append(
        stage(
            map_to_columns(
                partitioned,
                partial(_search_collections, search=search, folder=folder),
                _RUN_SCHEMA,
            )
        )
    )

    skewed_passages = stage(
        candidates.filter("crowded").selectExpr("doc_id", "start AS base", "data")
    )
    if not skewed_passages.isEmpty():
        runs.append(
            _find_repeated_windows(
                skewed_passages,
                replace(
                    search, reach=max(1, search.reach // _MINIMIZER_WINDOW_DIVISOR)
                ),
            )
        )
    return union_all(runs)


def _find_shared_anchor_passages(texts: DataFrame, split_fn, schema: str) -> DataFrame:
    """Find passages whose anchor is not unique. Splitting the texts twice is cheaper than materializing all passages."""
    passages = map_to_columns(texts, split_fn, schema)
    counts = passages.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    return stage(
        passages.join(
            stage(counts.filter("copies > 1").select("anchor")), "anchor", "left_semi"
        )
    )


def _extract_candidate_passages(
    texts: DataFrame, variants: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Extract the bytes of each distinct passage that shares its anchor with a different passage."""
    shared_anchors = stage(variants.groupBy("anchor").count().filter("count > 1"))
    is_skewed = (col("count") > search.max_rivals).alias("crowded")
    candidate_spans = (
        variants.join(shared_anchors, "anchor")
        .groupBy("first.doc_id", "first.base")
        .agg(
            collect_list(
                struct(
                    "anchor", "first.start", "first.windows", "first.lead", is_skewed
                )
            ).alias("wanted")
        )
    )

    def slice_passages(batches):
        for doc_id, base, data, passages in iter_rows(batches):
            for anchor, start, n_windows, anchor_offset, has_skewed_anchor in map(
                dict.values, passages
            ):
                passage = data[
                    start - base : start - base + n_windows + search.length - 1
                ]
                yield anchor, doc_id, start, anchor_offset, passage, has_skewed_anchor

    with_spans = texts.join(
        stage(candidate_spans).hint("shuffle_hash"), ["doc_id", "base"]
    )
    return stage(map_to_tuples(with_spans, slice_passages, _CANDIDATE_SCHEMA))


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's minimum hash, by the high 32 bits. Ties go to the leftmost."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _split_into_passages(batches, search: _SearchConfig) -> Iterator[list]:
    """Split texts into passages. ``lead`` is the anchor's byte offset within its passage.

    Consecutive identical passages in periodic text are collapsed into one row and counted in ``copies``.
    """
    hasher = RollingHash()
    for batch in split_batches(batches, "data"):
        all_data, all_offsets = concat_bytes(batch["data"])
        doc_ids = batch["doc_id"].to_numpy()
        bases = batch["base"].to_numpy()
        chunk_results = []
        for chunk_start in range(
            0, len(all_data) - search.length + 1, _WINDOWS_PER_BATCH
        ):
            data = all_data[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + search.length - 1
            ]
            offsets = all_offsets - chunk_start
            hasher.load(data)
            hashes = hasher.windows(search.anchor_bytes)
            anchor_positions = _find_minimizer_positions(hashes, search.reach)

            split_points = np.concatenate(
                [
                    find_run_boundaries(anchor_positions),
                    offsets,
                    offsets - search.length + 1,
                ]
            )
            bounds = sorted_distinct(split_points.clip(0, len(anchor_positions)))
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            within_text = bounds[:-1] + search.length <= offsets[rows + 1]
            rows, starts, n_windows = (
                rows[within_text],
                bounds[:-1][within_text],
                np.diff(bounds)[within_text],
            )

            slices = map(
                slice,
                starts.tolist(),
                (starts + n_windows + search.length - 1).tolist(),
            )
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(data.tobytes().__getitem__, slices)),
                np.uint64,
            )
            anchors, anchor_offsets = (
                hashes[anchor_positions[starts]],
                anchor_positions[starts] - starts,
            )
            starts_in_doc = bases[rows] + starts - offsets[rows]
            columns = (
                anchors.view(np.int64),
                digests.view(np.int64),
                doc_ids[rows],
                bases[rows],
                starts_in_doc,
            )
            run_bounds = find_run_boundaries(rows, digests)
            chunk_results.append(
                [
                    *(
                        column[run_bounds[:-1]]
                        for column in (*columns, n_windows, anchor_offsets)
                    ),
                    np.diff(run_bounds),
                ]
            )
        if chunk_results:
            yield [np.concatenate(column) for column in zip(*chunk_results)]


def _search_collections(batches, search: _SearchConfig, folder: str) -> Iterator[list]:
    """Batch passages into collections, keeping each anchor's passages together, and find their repeated windows.

    Every window of a passage contains the anchor, so the anchor's bytes don't need sorting. They are compared once
    and dictionary-encoded, and the collection stores only the context bytes on either side.
    """
    collection, n_bytes, anchor_ids = [], 0, {}
    for _, passages in groupby(iter_rows(batches), itemgetter(0)):
        for _, doc_id, start, anchor_offset, data in passages:
            context = data[:anchor_offset] + data[anchor_offset + search.anchor_bytes :]
            anchor_id = anchor_ids.setdefault(
                data[anchor_offset : anchor_offset + search.anchor_bytes],
                len(anchor_ids),
            )
            collection.append((doc_id, start, anchor_offset, anchor_id, context))
            n_bytes += len(context)
        if n_bytes >= search.collection_bytes:
            yield _find_repeats_in_collection(collection, search.reach - 1, folder)
            collection, n_bytes, anchor_ids = [], 0, {}
    if collection:
        yield _find_repeats_in_collection(collection, search.reach - 1, folder)


def _find_repeats_in_collection(
    collection: list[tuple], context_length: int, folder: str
) -> list:
    """Find runs of repeated windows, matching on anchor, anchor offset and the ``context_length`` surrounding bytes."""
    *metadata, contexts = zip(*collection)
    doc_ids, starts, anchor_offsets, anchor_ids = map(np.array, metadata)
    offsets = lengths_to_offsets([len(context) for context in contexts])
    suffix_array = sort_suffixes(
        np.frombuffer(b"".join(contexts), np.uint8), offsets, folder
    )

    matches_previous = suffix_array.lcp >= context_length
    ranks = np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))
    positions = suffix_array.starts[ranks]
    passage_by_position = np.repeat(
        np.arange(len(contexts), dtype=np.int32), np.diff(offsets)
    )
    passage_ids = passage_by_position[positions]
    bytes_before_anchor = offsets[passage_ids] + anchor_offsets[passage_ids] - positions
    window_keys = (
        np.cumsum(~matches_previous[ranks]) * len(contexts) + anchor_ids[passage_ids]
    ) * (context_length + 1) + bytes_before_anchor
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)

    repeat_positions = np.sort(positions[counts[inverse] > 1])
    run_bounds = find_run_boundaries(
        passage_by_position[repeat_positions],
        repeat_positions - np.arange(len(repeat_positions)),
    )
    run_starts = repeat_positions[run_bounds[:-1]]
    passage_ids = passage_by_position[run_starts]
    return [
        doc_ids[passage_ids],
        starts[passage_ids] + run_starts - offsets[passage_ids],
        np.diff(run_bounds),
    ]
