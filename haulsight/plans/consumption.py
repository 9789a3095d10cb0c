"""Normal fuel consumption, compared across the fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, try_divide, when

from haulsight.functions.fuel import is_fuel_level_in_range
from haulsight.operators.joins import broadcast_if_small, join_null_safe
from haulsight.operators.quantiles import exact_medians
from haulsight.operators.rows import last_per
from haulsight.plans.steps import LOG_ORDER, burn_steps, stamped
from haulsight.session import materialize


def efficiency_rollup(log: DataFrame) -> DataFrame:
    """Compute fuel burn per hour and per kilometre by type and brand, with type subtotals and a fleet total."""
    rollup_level = (
        when(grouping("type") == 1, "fleet")
        .when(grouping("brand") == 1, "type")
        .otherwise("brand")
    )
    aggregates = [F.sum(name).alias(name) for name in ("hours", "km", "burn")]
    brand_totals = burn_steps(log).groupBy("type", "brand").agg(*aggregates)
    return (
        brand_totals.rollup("type", "brand")
        .agg(rollup_level.alias("level"), *aggregates)
        .select("level", "type", "brand", "hours", "km", "burn")
        .withColumns(
            {
                "burn_per_hour": col("burn") / col("hours"),
                "burn_per_km": try_divide("burn", "km"),
            }
        )
    )


def _burn_per_hour() -> Column:
    return (F.sum("burn") / F.sum("hours")).alias("burn_per_hour")


def find_burn_outliers(log: DataFrame, factor: float = 1.5) -> DataFrame:
    """Flag machines whose hourly burn exceeds ``factor`` times their type's median, suggesting a leak or skimming."""
    burn_rates = materialize(
        burn_steps(log).groupBy("id", "type").agg(_burn_per_hour())
    )
    medians = materialize(
        exact_medians(burn_rates, "type", "burn_per_hour", unique_by="id")
    )
    rates_with_median = join_null_safe(burn_rates, broadcast_if_small(medians), "type")
    is_outlier = col("burn_per_hour") > factor * col("median")
    return rates_with_median.withColumn("outlier", is_outlier).withColumnRenamed(
        "median", "type_median"
    )


def estimate_fuel_range(log: DataFrame) -> DataFrame:
    """Estimate each machine's remaining working hours from its latest fuel level and its normal burn rate.

    Readings timestamped after their load time are ignored, so that a future-dated reading can't mask newer
    ones. The rate and the hours are null for a machine with no recorded fuel burn.
    """
    valid_readings = stamped(log).filter(
        is_fuel_level_in_range() & (col("timestamp") <= col("loaded_at"))
    )
    latest_levels = last_per(
        valid_readings.select("id", *LOG_ORDER, "fuel_level"), ["id"], LOG_ORDER
    )
    burn_rates = (
        burn_steps(log).groupBy("id").agg(_burn_per_hour()).filter("burn_per_hour > 0")
    )
    hours_left = col("fuel_level") / col("burn_per_hour")
    return latest_levels.join(burn_rates, "id", "left").select(
        "id",
        col("timestamp").alias("level_at"),
        "fuel_level",
        "burn_per_hour",
        hours_left.alias("hours_left"),
    )
