"""Split the ordered rows of skewed keys into slices that separate tasks can sort.

``Window.partitionBy("id")`` sends a machine's whole history to one task, and one high-volume tracker can
account for a third of a table. Fixed time buckets don't help when its clock is stuck. So, like a range
partitioner, :meth:`Slicing.plan` draws a fixed-size sample and splits only the keys larger than one slice,
at any point in their sort order. Windows then run over ``(key, slice)``, still in a single shuffle.

``slice`` is 0 for a key that wasn't split. For split keys it is positive and increases with the sort order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from haulsight.operators.rows import with_pushdown_barrier
from haulsight.session import MIN_SLICE_ROWS, is_estimated_small, target_parallelism

SLICE_COLUMN = "slice"
REPLICA_COLUMN = "echo"
_POSITION_COLUMN = "slice_position"

# These cap the sample at about 650,000 narrow rows, and the split points at 32,768, for a table of any size.
_MAX_SLICES = 32_768
_SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 20

RowWiseTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def sample_for_slicing(rows: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if the input is too small to need splitting."""
    if is_estimated_small(rows):
        return None
    spark = rows.sparkSession
    n_rows = rows.count()
    n_slices = min(
        _SLICES_PER_TASK * target_parallelism(spark),
        _MAX_SLICES,
        n_rows // MIN_SLICE_ROWS.get(spark),
    )
    if n_slices < 2:
        return None
    return rows.sample(fraction=min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows), seed=0)


def _sort_key_columns(rows: DataFrame, key: str, order: Sequence[str]) -> list[Column]:
    """Return numeric sort key columns that Python and Spark order identically. Bigint keys hash without collisions."""
    dtypes = dict(rows.dtypes)
    numeric_columns = (
        unix_micros(name).alias(name) if dtypes[name] == "timestamp" else col(name)
        for name in order
    )
    return [xxhash64(key).alias(key), *numeric_columns]


@dataclass(frozen=True)
class Slicing:
    """Split points for skewed keys. Each entry in ``cuts`` is the sort key of an actual row, the last of its slice."""

    key: str
    order: tuple[str, ...]
    cuts: pa.StructArray | None = None
    has_crowded_position: bool = False

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        keep: RowWiseTransform = unchanged,
    ) -> "Slicing":
        """Choose split points for ``keep(rows)``, whose ``order`` columns are non-null numbers or timestamps.

        ``keep`` is a row-wise filter. It is passed separately so that it is evaluated only on the sample.
        """
        sample = sample_for_slicing(rows)
        if sample is None:
            return cls(key, tuple(order))
        sample = keep(sample)
        sort_keys = sample.select(_sort_key_columns(sample, key, order)).toArrow()
        ordered = sort_keys.sort_by(
            [(name, "ascending") for name in sort_keys.column_names]
        )
        candidates = list(
            zip(
                *(
                    column.to_numpy()[::SAMPLES_PER_SLICE].tolist()
                    for column in ordered.columns
                )
            )
        )
        split_points = sorted(
            {
                current
                for previous, current in pairwise(candidates)
                if previous[0] == current[0]
            }
        )
        if not split_points:
            return cls(key, tuple(order))
        return cls(
            key,
            tuple(order),
            pa.array(split_points, pa.struct(sort_keys.schema)),
            len(set(candidates)) < len(candidates),
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``slice`` column."""
        if self.cuts is None:
            return rows.withColumn(SLICE_COLUMN, lit(0))
        sliced = self._search(rows, self._cut_array(rows.sparkSession))
        return with_pushdown_barrier(sliced, SLICE_COLUMN, col(SLICE_COLUMN)).select(
            *rows.columns, SLICE_COLUMN
        )

    def assign_with_echoes(self, rows: DataFrame) -> DataFrame:
        """Add ``slice`` and replicate each slice's last row into the next slice, flagging the replica with ``echo``."""
        if self.cuts is None:
            return rows.withColumns({SLICE_COLUMN: lit(0), REPLICA_COLUMN: lit(False)})
        split_points = self._cut_array(rows.sparkSession)
        sliced = self._search(rows, split_points).withColumn(
            "ends_slice",
            col(_POSITION_COLUMN) == get(split_points, col(SLICE_COLUMN) - 1),
        )
        replicated = sliced.withColumn(
            REPLICA_COLUMN,
            expr("explode(if(ends_slice, array(false, true), array(false)))"),
        )
        return replicated.select(
            *rows.columns, expr("slice + int(echo)").alias(SLICE_COLUMN), REPLICA_COLUMN
        )

    def shuffle(self, sliced: DataFrame) -> DataFrame:
        """Repartition to co-locate each slice's rows, so windows over the key and ``slice`` need no further shuffle."""
        return (
            sliced.repartition(self.key)
            if self.cuts is None
            else sliced.repartition(self.key, SLICE_COLUMN)
        )

    def _cut_array(self, spark: SparkSession) -> Column:
        """Return the split points as a scalar subquery. A literal would repeat thousands of them throughout the plan."""
        single_row_array = pa.ListArray.from_arrays([0, len(self.cuts)], self.cuts)
        return spark.createDataFrame(pa.table({"cuts": single_row_array})).scalar()

    def _search(self, rows: DataFrame, split_points: Column) -> DataFrame:
        """Set ``slice`` to one plus the number of split points before the row's sort key, or 0 for unsplit keys.

        The binary search is unrolled into one projection per step, which keeps it in whole-stage codegen.
        """
        split_key_hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in self.cuts.field(self.key).unique().to_pylist()
        )
        rows = rows.withColumn(
            SLICE_COLUMN, expr(f"int(xxhash64({self.key}) IN ({split_key_hashes}))")
        )
        sort_key = struct(*_sort_key_columns(rows, self.key, self.order)).cast(
            rows.select(split_points[0]).schema[0].dataType
        )
        rows = rows.withColumn(_POSITION_COLUMN, when(col(SLICE_COLUMN) > 0, sort_key))
        for power in reversed(range(len(self.cuts).bit_length())):
            stride = 2**power
            is_after_split = col(_POSITION_COLUMN) > get(
                split_points, expr(f"slice + {stride - 2}")
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(is_after_split, expr(f"slice + {stride}")).otherwise(
                    col(SLICE_COLUMN)
                ),
            )
        return rows
