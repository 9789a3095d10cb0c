"""Baseline fuel consumption model per machine type, used to measure fuel losses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from haulsight.functions.times import utc_day
from haulsight.operators.joins import broadcast_if_small, join_null_safe
from haulsight.plans.steps import burn_steps
from haulsight.sources.tables import VersionedTable

SCHEMA = "type string, step_count bigint, per_hour double, per_km double"

# At or above this squared correlation, time and distance are treated as collinear and the coefficients are null.
_COLLINEARITY_THRESHOLD = 0.999999


def fit(log_df: DataFrame) -> DataFrame:
    """Fit ``burn = per_hour * hours + per_km * km`` by least squares for each type, in a single aggregation."""

    def sum_product(left: str, right: str) -> Column:
        return F.sum(col(left) * col(right))

    sum_hours_sq = sum_product("hours", "hours")
    sum_hours_km = sum_product("hours", "km")
    sum_km_sq = sum_product("km", "km")
    sum_hours_burn = sum_product("hours", "burn")
    sum_km_burn = sum_product("km", "burn")
    determinant = when(
        sum_hours_km * sum_hours_km
        < _COLLINEARITY_THRESHOLD * sum_hours_sq * sum_km_sq,
        sum_hours_sq * sum_km_sq - sum_hours_km * sum_hours_km,
    )
    return (
        burn_steps(log_df)
        .groupBy("type")
        .agg(
            count("*").alias("step_count"),
            (
                (sum_hours_burn * sum_km_sq - sum_km_burn * sum_hours_km) / determinant
            ).alias("per_hour"),
            (
                (sum_km_burn * sum_hours_sq - sum_hours_burn * sum_hours_km)
                / determinant
            ).alias("per_km"),
        )
    )


def train(log_df: DataFrame, path: str) -> DataFrame:
    """Fit the model, replace the coefficients table at ``path``, and return it."""
    table = VersionedTable(log_df.sparkSession, path, SCHEMA)
    table.replace(fit(log_df))
    return table.read()


def compute_burn_residuals(log_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Compare each machine's normal burn per UTC day with the expected burn for its type, time and distance.

    ``unexplained`` is the residual, ``burn - expected_burn``. It and ``expected_burn`` are null for types without
    coefficients.
    """
    totals = (F.sum(name).alias(name) for name in ("hours", "km", "burn"))
    daily_df = (
        burn_steps(log_df)
        .groupBy("id", "type", utc_day("timestamp").alias("day"))
        .agg(*totals)
    )
    expected_burn = col("per_hour") * col("hours") + col("per_km") * col("km")
    return join_null_safe(
        daily_df, broadcast_if_small(coefficients_df), "type", "left"
    ).select(
        *daily_df.columns,
        expected_burn.alias("expected_burn"),
        (col("burn") - expected_burn).alias("unexplained")
    )
