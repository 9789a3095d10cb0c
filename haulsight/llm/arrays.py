"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Tasks process texts in blocks of about a megabyte. Memory use scales with the block size or the longest single
text, never with the partition size.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 1024

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert element lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every ``range(start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which hashes integers first."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def slice_by_weight(
    weights, max_weight: int, max_count: int | None = None
) -> Iterator[slice]:
    """Split a sequence into slices of total weight at most ``max_weight``. An oversized element gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right"))
            - 1
            - start
        )
        count = max(1, min(n_within_limit, max_count or n_within_limit))
        yield slice(start, start + count)
        start += count


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, based on the byte size of a text column."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as Python tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the user has already set it.

    Spark's default allows 64 MB batches, and each task holds three off-heap copies of a batch. The setting is
    read at execution time, so it has to stay lowered in the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_to_columns(df: DataFrame, func, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a ``func(batches)`` that yields lists of columns, converted to the schema's types."""
    _limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_batches(batches):
        for columns in func(batches):
            yield pa.record_batch(
                [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(to_batches, schema)


def map_to_tuples(
    df: DataFrame, func, schema: str, rows_per_batch: int = _ROWS_PER_BATCH
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func(batches)`` that yields one tuple per row."""

    def to_columns(batches):
        rows = iter(func(batches))
        while chunk := list(islice(rows, rows_per_batch)):
            yield list(zip(*chunk))

    return map_to_columns(df, to_columns, schema)


class RollingHash:
    """Polynomial hashes of arbitrary byte ranges in a block, each computed from two prefix sums.

    Equal byte sequences hash equally regardless of position. The high bits are well mixed; the low bits are not.
    Reuse one instance across blocks to avoid recomputing the powers.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(data) >= len(self._powers):
            size = max(len(data) + 1, 2 * min(len(self._powers), BLOCK_BYTES))
            self._powers = np.full(
                size, HASH_MULTIPLIER, np.uint64
            ).cumprod() * np.uint64(HASH_MULTIPLIER)
            self._inverses = np.full(
                size, pow(HASH_MULTIPLIER, -1, 2**64), np.uint64
            ).cumprod()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` bytes."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
