"""Exact order statistics for groups too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from haulsight.operators.joins import join_null_safe
from haulsight.operators.sequence import with_running_sums
from haulsight.operators.slices import Slicing


def exact_medians(df: DataFrame, key: str, value_col: str, unique_by: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per ``key``, averaging the middle two values for even counts.

    Spark's built-in ``median`` collects all of a key's values in one task, so this ranks them per slice instead.
    """
    order_cols = (value_col, unique_by)
    ranked = with_running_sums(
        Slicing.plan(df, key, order_cols).assign(df), key, order_cols, rank=lit(1)
    )
    with_counts = join_null_safe(ranked, df.groupBy(key).count(), key)
    middle_rows = with_counts.filter((2 * col("rank") - col("count")).between(0, 2))
    return middle_rows.groupBy(key).agg(avg(value_col).alias("median"))
