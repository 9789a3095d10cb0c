"""Build the Burrows-Wheeler transform (BWT), longest common prefix (LCP) and suffix arrays of a string collection.

The arrays are built column by column (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets", 2012). Pass ``j`` inserts one symbol per string, the one preceding its
suffix of length ``j``. The partial arrays are stored in a file: each pass reads it sequentially, merges in the new
column and writes the next file. The same scan computes the insert positions of the next column.

Each string has a unique end marker that sorts before all bytes, so common prefixes never cross string boundaries.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

from haulsight.llm.arrays import lengths_to_offsets

BLOCK_RECORDS = 2**17
_END_MARKER = 0


class SuffixOrder(NamedTuple):
    """One entry per suffix, in sorted order. Empty suffixes come first, ordered by string index."""

    # The byte preceding the suffix, or -1 if the suffix is a whole string.
    bwt: np.ndarray
    # Length in bytes of the longest common prefix with the previous suffix.
    lcp: np.ndarray
    # Start offset of the suffix in the collection's bytes.
    starts: np.ndarray


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one pass, sorted by position, and their LCPs with both neighbours."""

    strings: np.ndarray
    positions: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


class _NextColumnBuilder:
    """Computes the next column incrementally from the output blocks of a pass.

    When symbol ``c`` is prepended to a suffix, its rank is the number of earlier occurrences of ``c`` in the BWT.
    Its new neighbours come from the nearest ``c`` above and below, and its LCP with each is one more than the
    minimum LCP in between.
    """

    def __init__(
        self, column: _SuffixColumn, symbols: np.ndarray, alphabet: np.ndarray
    ) -> None:
        self._strings = column.strings
        self._symbols = symbols
        self._alphabet = alphabet
        self._ranks = np.zeros(len(symbols), np.int64)
        self._above = np.zeros(len(symbols), symbols.dtype)
        self._below = np.zeros(len(symbols), symbols.dtype)
        # Per-symbol state carried across blocks: the occurrence count, an upper bound on the LCP between its latest
        # and next occurrences, and the inserted suffix whose LCP is pending until that next occurrence.
        self._seen = np.zeros(len(alphabet), np.int64)
        self._shareable = np.zeros(len(alphabet), symbols.dtype)
        self._waiting = np.full(len(alphabet), -1)

    def watch(
        self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray, inserted: slice
    ) -> None:
        """Process the next block. ``inserted`` selects the column's suffixes in it; ``is_new`` marks their positions."""
        symbol_order = np.argsort(bwt, kind="stable")
        bucket_ends = np.searchsorted(bwt, self._alphabet, "right", symbol_order)
        bucket_starts = np.append(0, bucket_ends[:-1])
        extended_lcp = np.append(
            lcp + 1, np.full(1, np.iinfo(lcp.dtype).max, lcp.dtype)
        )

        slots = np.flatnonzero(is_new.take(symbol_order))
        rows = inserted.start + np.argsort(self._symbols[inserted], kind="stable")
        symbols = self._symbols[rows]
        positions = symbol_order[slots]
        ranks = slots - bucket_starts[symbols]
        is_first = ranks == 0
        is_last = slots + 1 == bucket_ends[symbols]
        prev_positions = np.where(is_first, -1, symbol_order[slots - 1])
        next_positions = np.where(
            is_last, positions, symbol_order.take(slots + 1, mode="clip")
        )
        lcp_above, lcp_below = _range_minima(
            extended_lcp, prev_positions + 1, positions + 1, next_positions + 1
        )
        lcp_above[is_first] = np.minimum(
            lcp_above[is_first], self._shareable[symbols[is_first]]
        )
        lcp_below[is_last] = 0
        self._ranks[rows], self._above[rows], self._below[rows] = (
            self._seen[symbols] + ranks,
            lcp_above,
            lcp_below,
        )

        present_symbols = np.flatnonzero(bucket_ends > bucket_starts)
        pending_symbols = present_symbols[self._waiting[present_symbols] >= 0]
        (head_minima,) = _range_minima(
            extended_lcp,
            np.zeros_like(pending_symbols),
            symbol_order[bucket_starts[pending_symbols]] + 1,
        )
        self._below[self._waiting[pending_symbols]] = np.minimum(
            head_minima, self._shareable[pending_symbols]
        )
        self._waiting[present_symbols] = -1
        self._waiting[symbols[is_last]] = rows[is_last]

        (tail_minima,) = _range_minima(
            extended_lcp,
            symbol_order[bucket_ends[present_symbols] - 1] + 1,
            np.full_like(present_symbols, len(bwt)),
        )
        self._shareable = np.minimum(self._shareable, extended_lcp.min())
        self._shareable[present_symbols] = tail_minima
        self._seen += bucket_ends - bucket_starts

    def next_column(self, n_strings: int) -> _SuffixColumn:
        rows = np.argsort(self._symbols, kind="stable")[
            np.count_nonzero(self._symbols == _END_MARKER) :
        ]
        bucket_starts = lengths_to_offsets(np.append(n_strings, self._seen[1:]))
        positions = bucket_starts[self._symbols[rows]] + self._ranks[rows]
        return _SuffixColumn(
            self._strings[rows], positions, self._above[rows], self._below[rows]
        )


def _range_minima(values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[bounds[k][i]:bounds[k + 1][i]]`` for each ``k`` and ``i``.

    ``reduceat`` also scans the gap between sets of bounds unless the index decreases, so the sets are reversed.
    """
    minima = np.minimum.reduceat(values, np.stack(bounds, axis=1)[::-1].ravel())
    return minima.reshape(-1, len(bounds))[::-1, :-1].T


def _slice_between(positions: np.ndarray, start: int, end: int) -> slice:
    return slice(*np.searchsorted(positions, (start, end)))


def _insert_column(
    source,
    target,
    size: int,
    column: _SuffixColumn,
    symbols: np.ndarray,
    builder: _NextColumnBuilder,
    block_size: int,
):
    """Copy ``source`` to ``target``, merging in a column. Each record is a (symbol, LCP) pair."""
    record_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    for start in range(0, size, block_size):
        end = min(start + block_size, size)
        inserted = _slice_between(column.positions, start, end)
        insert_positions = column.positions[inserted] - start
        is_new = np.zeros(end - start, bool)
        is_new[insert_positions] = True
        records = np.empty(end - start, record_dtype)
        records[~is_new] = np.frombuffer(
            source.read((end - start - len(insert_positions)) * record_dtype.itemsize),
            record_dtype,
        )

        bwt, lcp = records.view(symbols.dtype).reshape(-1, 2).T
        preceding = _slice_between(column.positions, start - 1, end - 1)
        lcp[column.positions[preceding] + 1 - start] = column.lcp_below[preceding]
        bwt[insert_positions], lcp[insert_positions] = (
            symbols[inserted],
            column.lcp_above[inserted],
        )
        target.write(records)
        builder.watch(np.ascontiguousarray(bwt), lcp, is_new, inserted)


def _normalize_uri(folder: str) -> str:
    """Convert a Hadoop URI for PyArrow. Hadoop omits percent-encoding and uses the ``s3a`` scheme for S3."""
    return (
        folder
        if folder.startswith("/")
        else quote(re.sub("^s3a:", "s3:", folder), safe=":/@")
    )


@contextmanager
def _temp_directory(parent: str) -> Iterator[fs.FileSystem]:
    """Create a directory unique to this task attempt under a URI or path, and delete it on exit."""
    filesystem, path = fs.FileSystem.from_uri(_normalize_uri(parent))
    temp_path = f"{path}/suffix-order-{uuid.uuid4().hex}"
    filesystem.create_dir(temp_path)
    try:
        yield fs.SubTreeFileSystem(temp_path, filesystem)
    finally:
        filesystem.delete_dir(temp_path)


def _recover_suffix_starts(bwt: np.ndarray, string_ends: np.ndarray) -> np.ndarray:
    """Recover each suffix's start offset by traversing all strings backwards through the final BWT."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    starts = np.empty(len(bwt), np.int32)
    ranks = np.arange(len(string_ends))
    offsets = string_ends
    while len(ranks):
        starts[ranks] = offsets
        has_more = bwt[ranks] != _END_MARKER
        ranks = lf_mapping[ranks[has_more]]
        offsets = offsets[has_more] - 1
    return starts


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, folder: str, block_size: int = BLOCK_RECORDS
) -> SuffixOrder:
    """Sort the suffixes of the strings ``data[offsets[i]:offsets[i + 1]]``, using temporary files under ``folder``.

    The algorithm makes one pass per byte of the longest string, so it is best suited to many short strings.
    """
    n_strings = len(offsets) - 1
    lengths = np.diff(offsets)
    is_used = np.bincount(data, minlength=256) > 0
    bytes_by_symbol = np.append(-1, np.flatnonzero(is_used)).astype(np.int16)
    dtype = np.min_scalar_type(
        max(len(bytes_by_symbol), int(lengths.max(initial=0)) + 1)
    )
    encoded = np.append(np.cumsum(is_used).astype(dtype)[data], dtype.type(_END_MARKER))
    alphabet = np.arange(len(bytes_by_symbol), dtype=dtype)

    column = _SuffixColumn(
        np.arange(n_strings),
        np.arange(n_strings),
        np.zeros(n_strings, dtype),
        np.zeros(n_strings, dtype),
    )
    size = depth = 0
    with _temp_directory(folder) as temp_fs:
        temp_fs.open_output_stream("pass-0").close()
        while len(column.strings):
            depth, size = depth + 1, size + len(column.strings)
            symbols = encoded[np.where(lengths >= depth, offsets[1:] - depth, -1)][
                column.strings
            ]
            builder = _NextColumnBuilder(column, symbols, alphabet)
            input_path, output_path = f"pass-{depth - 1}", f"pass-{depth}"
            with temp_fs.open_input_stream(
                input_path
            ) as source, temp_fs.open_output_stream(output_path) as target:
                _insert_column(
                    source, target, size, column, symbols, builder, block_size
                )
            temp_fs.delete_file(input_path)
            column = builder.next_column(n_strings)
        with temp_fs.open_input_stream(f"pass-{depth}") as source:
            bwt, lcp = np.frombuffer(source.read(), dtype).reshape(-1, 2).T.copy()
    return SuffixOrder(
        bytes_by_symbol[bwt], lcp, _recover_suffix_starts(bwt, offsets[1:])
    )
