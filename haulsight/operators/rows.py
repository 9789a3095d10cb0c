"""DataFrame helpers shared by the other operators and the jobs."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggregate: Callable
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected = rows.groupBy(*keys).agg(
        aggregate(struct(*order, *value_columns)).alias("picked")
    )
    return selected.select(
        *(name if name in keys else f"picked.{name}" for name in rows.columns)
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order``. Partial aggregation reduces large groups before the shuffle."""
    return _select_row_per_key(rows, keys, order, F.min)


def last_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order``. Partial aggregation reduces large groups before the shuffle."""
    return _select_row_per_key(rows, keys, order, F.max)


def max_timestamp_literal(rows: DataFrame, timestamp_column: str) -> Column:
    """Return the maximum of a timestamp column as a literal, or a null literal if it has no values."""
    return timestamp_micros(
        lit(rows.agg(unix_micros(F.max(timestamp_column))).first()[0]).cast("bigint")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so that later filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the filter
    references it. It can't push such a filter below the generator that produces the column.
    """
    return rows.withColumn(name, explode(array(value)))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores. Large or streaming inputs are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 >= cores:
        return rows
    return rows.repartition(cores)
