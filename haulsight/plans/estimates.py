"""Approximate quantiles and distinct counts from small, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
)

from haulsight.functions.geo import located, grid_cell_index
from haulsight.functions.times import exact_seconds, utc_day
from haulsight.operators.rows import union_all
from haulsight.plans.steps import log_steps, stamped
from haulsight.sources.tables import VersionedTable

# Rank errors of 0.01 % for speeds and about 0.04 % for delays; a standard error of 0.6 % for machine counts.
_SPEED_ACCURACY = 10_000
_DELAY_SKETCH_SIZE = 8_192
_MACHINE_SKETCH_BITS = 15


def _quantile_columns(
    array_column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    return [
        col(array_column)[index].alias(name) for index, name in enumerate(quantiles)
    ]


def speed_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 speeds per machine type, as a guide to speeding thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("speed", list(quantiles.values()), _SPEED_ACCURACY)
    stats_by_type = (
        log_steps(log)
        .groupBy("type")
        .agg(count("speed").alias("speeds"), estimates.alias("estimates"))
    )
    return stats_by_type.filter("speeds > 0").select(
        "type", "speeds", *_quantile_columns("estimates", quantiles)
    )


class DelaySketches:
    """Stored KLL sketches of ingestion delay in seconds, one per load day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, "load_day date, readings bigint, sketch binary"
        )

    def store(self, log: DataFrame) -> None:
        """Upsert a sketch for each load day in ``log``, replacing any existing sketch for that day."""
        sketch = kll_sketch_agg_double(
            exact_seconds("timestamp", "loaded_at"), _DELAY_SKETCH_SIZE
        )
        by_load_day = log.filter("timestamp IS NOT NULL").groupBy(
            utc_day("loaded_at").alias("load_day")
        )
        self.table.upsert(
            by_load_day.agg(count("*").alias("readings"), sketch.alias("sketch")),
            ["load_day"],
        )

    def quantiles(self) -> DataFrame:
        """Estimate delay quantiles per day, plus an overall row with a null ``load_day``. Only the sketches are read."""
        quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
        daily_sketches = self.table.read()
        merged_sketch = kll_merge_agg_double("sketch", _DELAY_SKETCH_SIZE).alias(
            "sketch"
        )
        overall = daily_sketches.agg(
            F.sum("readings").alias("readings"), merged_sketch
        ).filter("readings > 0")
        estimates = kll_sketch_get_quantile_double(
            "sketch", lit(list(quantiles.values()))
        )
        rows = union_all([daily_sketches, overall]).withColumn("estimates", estimates)
        return rows.select(
            "load_day", "readings", *_quantile_columns("estimates", quantiles)
        )


class ActivitySketches:
    """Stored HyperLogLog sketches of machine IDs, one per one-degree grid cell and UTC day."""

    _KEY = ("cell_x", "cell_y", "day")

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            "cell_x int, cell_y int, day date, readings bigint, sketch binary",
        )

    def store(self, log: DataFrame) -> None:
        """Upsert a sketch for each grid cell and day in ``log``, replacing any existing sketch for that key."""
        key_columns = (
            grid_cell_index("lon", 1),
            grid_cell_index("lat", 1),
            utc_day("timestamp"),
        )
        by_cell_day = located(stamped(log)).groupBy(
            *(column.alias(name) for name, column in zip(self._KEY, key_columns))
        )
        sketch = hll_sketch_agg("id", _MACHINE_SKETCH_BITS).alias("sketch")
        self.table.upsert(
            by_cell_day.agg(count("*").alias("readings"), sketch), self._KEY
        )

    def active_machines(self) -> DataFrame:
        """Estimate distinct machines per grid cell, daily and over a trailing 7-day window. Only the sketches are read."""
        is_current_day = col("age") == 0
        return (
            self.table.read()
            .withColumn("age", explode(lit(list(range(7)))))
            .groupBy("cell_x", "cell_y", date_add("day", "age").alias("day"))
            .agg(
                F.max(when(is_current_day, col("readings"))).alias("readings"),
                F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                    "machines_day"
                ),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("machines_week"),
            )
            .filter("readings IS NOT NULL")
        )
