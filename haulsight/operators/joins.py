"""Joins between a large, skewed table and a table that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    unix_micros,
    xxhash64,
)

from haulsight.operators.rows import union_all
from haulsight.operators.sequence import with_preceding_max
from haulsight.operators.slices import SAMPLES_PER_SLICE, Slicing, sample_for_slicing
from haulsight.session import BROADCAST_BYTES, is_estimated_small

_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold. Variable-width values are sized by their string length."""
    variable_cols = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    )
    byte_lengths = (
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_cols
    )
    row_bytes = sum(
        byte_lengths, lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` is true; otherwise the join shuffles.

    A table already estimated to be small is neither measured nor hinted: the planner's own size check handles it.
    """
    return broadcast(df) if not is_estimated_small(df) and fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality."""
    right = right.withColumnRenamed(key, "right_key")
    return left.join(right, col(key).eqNullSafe(col("right_key")), how).drop(
        "right_key"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], small: bool | None = None
) -> DataFrame:
    """Left-join ``facts`` to ``lookup``, which has one row per join key.

    A small ``lookup`` is broadcast; pass ``small`` to reuse an earlier :func:`fits_broadcast` result.
    Otherwise the join shuffles, except for the few hot keys that would overload a task: their lookup rows are
    broadcast to avoid shuffling their fact rows.
    """
    keys = list(keys)
    if small is None and is_estimated_small(facts):
        return facts.join(lookup, keys, "left")
    if fits_broadcast(lookup) if small is None else small:
        return facts.join(broadcast(lookup), keys, "left")
    hot_key_hashes = _find_hot_key_hashes(facts, keys)
    if not hot_key_hashes:
        return facts.join(lookup, keys, "left")
    is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
    broadcast_joined = facts.filter(is_hot_key).join(
        broadcast(lookup.filter(is_hot_key)), keys, "left"
    )
    return (
        facts.filter(~is_hot_key)
        .join(lookup, keys, "left")
        .unionByName(broadcast_joined)
    )


def _find_hot_key_hashes(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated to fill at least one slice. The slice count bounds the result size."""
    sample = sample_for_slicing(facts)
    if sample is None:
        return []
    counts = sample.groupBy(xxhash64(*keys).alias("hash")).count()
    return [
        row.hash for row in counts.filter(col("count") >= SAMPLES_PER_SLICE).collect()
    ]


def as_of_join(
    probes: DataFrame, changes: DataFrame, key: str, time_col: str, tie_break: str
) -> DataFrame:
    """Add the struct ``entry`` to each probe: the latest change for its key at or before its ``time_col``.

    In ``changes``, a null ``time_col`` means valid from the beginning, and the highest ``tie_break`` wins among
    equal timestamps. ``probes`` should be distinct. Both sides are unioned into one ordered sequence rather than
    joined on the key, which avoids row explosion when a key has many probes and many changes.
    """
    value_cols = [
        name for name in changes.columns if name not in (key, time_col, tie_break)
    ]
    events = union_all(
        [
            changes.select(
                key,
                coalesce(unix_micros(time_col), lit(-(2**63))).alias("micros"),
                lit(0).alias("is_probe"),
                coalesce(col(tie_break), lit(0)).alias("tie"),
                struct(time_col, tie_break, *value_cols).alias("entry"),
            ),
            probes.withColumns(
                {
                    "micros": unix_micros(time_col),
                    "is_probe": lit(1),
                    "tie": xxhash64(*probes.columns),
                }
            ),
        ]
    )
    order_cols = ("micros", "is_probe", "tie")
    sliced = Slicing.plan(events, key, order_cols).assign(events)
    matched = with_preceding_max(sliced, key, order_cols, entry=col("entry"))
    return matched.filter("is_probe = 1").select(*probes.columns, "entry")
