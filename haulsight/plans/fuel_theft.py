"""Fuel theft detection from sudden fuel level drops, and reports for evaluating the alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from haulsight.functions.fuel import arrival_fuel_diff
from haulsight.functions.numbers import is_finite, sum_where
from haulsight.functions.times import exact_seconds, period_index, add_seconds, utc_hour
from haulsight.operators.decode import ARRIVAL_ORDER, decode_valid_readings
from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.rows import last_per
from haulsight.operators.sequence import with_previous
from haulsight.plans.register import deduplicate_equipment
from haulsight.plans.steps import log_steps, stamped
from haulsight.session import materialize, materialize_if_large
from haulsight.sources.tables import VersionedTable
from haulsight.thresholds import MAX_GAP_SECONDS, SPEED_LIMIT, THEFT_DROP_THRESHOLD

FUEL_THEFT_SCHEMA = "log_id bigint, id bigint, timestamp timestamp, location string, fuel_level double, fuel_diff double"


def theft_alerts(log: DataFrame, threshold: float = THEFT_DROP_THRESHOLD) -> DataFrame:
    """Return the log steps whose ``fuel_diff`` is below ``threshold``."""
    return log_steps(log).filter(col("fuel_diff") < threshold)


def backfill(
    log: DataFrame,
    path: str,
    threshold: float = THEFT_DROP_THRESHOLD,
    name: str | None = None,
) -> DataFrame:
    """Overwrite the fuel theft table at ``path`` with the alerts from the full log, and return it.

    If ``name`` is given, register the table in the catalog so that SQL readers can query it by that name
    after this and every later backfill.
    """
    table = VersionedTable(log.sparkSession, path, FUEL_THEFT_SCHEMA)
    if name:
        table.name_as(name)
    table.replace(theft_alerts(log, threshold))
    return table.read()


def with_subsequent_levels(
    alerts: DataFrame, log: DataFrame, window_seconds: int
) -> DataFrame:
    """Add the count (``followers``) and maximum (``best_level``) of finite levels in the window after each alert.

    Both sides are reduced to one row per machine and timestamp before the join, so the work per alert is
    bounded by ``window_seconds`` regardless of reporting frequency. ``alerts`` is read twice.
    """
    window_end = add_seconds("timestamp", window_seconds)
    periods = sequence(
        period_index("timestamp", window_seconds),
        period_index(window_end, window_seconds),
    )
    alert_periods = (
        alerts.select("id", "timestamp")
        .distinct()
        .withColumn("period", explode(periods))
    )
    levels = (
        stamped(log)
        .filter(is_finite("fuel_level"))
        .withColumn("period", period_index("timestamp", window_seconds))
    )
    # Spark pushes the semi-join below the aggregation if it can broadcast. Otherwise, the aggregation runs first
    # and collapses the duplicate timestamps from a stuck clock.
    levels_by_timestamp = (
        levels.groupBy("id", "period", col("timestamp").alias("seen_at"))
        .agg(count("*").alias("readings"), F.max("fuel_level").alias("level"))
        .join(
            broadcast_if_small(alert_periods.select("id", "period")),
            ["id", "period"],
            "semi",
        )
    )
    window_stats = (
        alert_periods.join(levels_by_timestamp, ["id", "period"])
        .filter((col("seen_at") > col("timestamp")) & (col("seen_at") <= window_end))
        .groupBy("id", "timestamp")
        .agg(F.sum("readings").alias("followers"), F.max("level").alias("best_level"))
    )
    return alerts.join(window_stats, ["id", "timestamp"], "left").fillna(
        {"followers": 0}
    )


def classify_loss_persistence(
    log: DataFrame, seconds: int = 120, threshold: float = THEFT_DROP_THRESHOLD
) -> DataFrame:
    """Classify each alert as a ``lasting`` loss or a gauge dip that ``recovered`` within ``seconds``."""
    alerts = theft_alerts(log, threshold).select(
        "log_id", "id", "timestamp", "fuel_diff", "previous_fuel_level"
    )
    verdict = (
        when(col("followers") == 0, "unknown")
        .when(col("best_level") - col("previous_fuel_level") < threshold, "lasting")
        .otherwise("recovered")
    )
    return with_subsequent_levels(materialize(alerts), log, seconds).select(
        "log_id",
        "id",
        "timestamp",
        "fuel_diff",
        "followers",
        "best_level",
        verdict.alias("verdict"),
    )


def theft_alert_cube(
    log: DataFrame, threshold: float = THEFT_DROP_THRESHOLD
) -> DataFrame:
    """Build a cube of alert counts and fuel lost by machine type, UTC hour and preceding reporting gap.

    ``left_out`` is the grouping ID: a bitmask of the rolled-up dimensions, with values 4, 2 and 1 respectively.
    """
    dimensions = {
        "type": col("type"),
        "hour_of_day": utc_hour("timestamp"),
        "after_silence": exact_seconds("previous_timestamp", "timestamp")
        > MAX_GAP_SECONDS,
    }
    totals = (
        theft_alerts(log, threshold)
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("left_out"),
            count("*").alias("alerts"),
            count_distinct("id").alias("machines"),
            F.sum(-col("fuel_diff")).alias("fuel_lost"),
        )
    )
    return totals.select("left_out", *dimensions, "alerts", "machines", "fuel_lost")


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_theft`` for each reviewed ``log_id``."""
    latest_reviews = last_per(
        reviews.filter("is_theft IS NOT NULL"), ["log_id"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.select("log_id", "is_theft")


def backtest_thresholds(
    log: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = (-5, -10, -15, -20, -25, -30, -40, -50),
) -> DataFrame:
    """Evaluate the alerts that each threshold would have raised against the inspectors' verdicts.

    ``precision`` is the fraction of a threshold's reviewed alerts that are confirmed thefts. ``recall`` is relative
    to the confirmed thefts found by the loosest threshold. Every threshold gets a row, even if it raises no alerts.
    """
    labelled = theft_alerts(log, max(thresholds)).join(
        latest_verdicts(reviews), "log_id", "left"
    )
    is_theft = col("is_theft")

    def evaluate(threshold: float) -> Column:
        is_alert = col("fuel_diff") < threshold
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & is_theft.isNotNull()).alias("reviewed"),
            count_if(is_alert & is_theft).alias("thefts"),
        )

    totals = labelled.agg(
        array(*map(evaluate, thresholds)).alias("tried"),
        count_if(is_theft).alias("known_thefts"),
    )
    metrics = {
        "precision": try_divide("thefts", "reviewed"),
        "recall": try_divide("thefts", "known_thefts"),
    }
    return (
        totals.select(inline("tried"), "known_thefts")
        .withColumns(metrics)
        .drop("known_thefts")
    )


def machine_scorecard(log: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return one row per reporting machine with its equipment attributes and its theft and speeding statistics."""
    is_theft = col("fuel_diff") < THEFT_DROP_THRESHOLD
    aggregations = {
        "readings": count("*"),
        "thefts": count_if(is_theft),
        "fuel_lost": sum_where(is_theft, -col("fuel_diff")),
        "speedings": count_if(col("speed") > SPEED_LIMIT),
        "top_speed": F.max("speed"),
    }
    stats = (
        log_steps(log)
        .groupBy("id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return stats.join(deduplicate_equipment(equipment), "id", "left").select(
        "id", "type", "brand", *aggregations
    )


def audit_arrival_order(
    messages: DataFrame, threshold: float = THEFT_DROP_THRESHOLD
) -> DataFrame:
    """Compare the alerts computed in arrival order with those computed in event-time order."""
    columns = ("message_id", "publish_time", "id", "timestamp", "fuel_level")
    readings = materialize_if_large(decode_valid_readings(messages).select(*columns))
    arrivals = with_previous(
        readings, "id", ARRIVAL_ORDER, ("timestamp", "fuel_level"), first_by="timestamp"
    )
    arrivals = materialize_if_large(
        arrivals.select(*columns, arrival_fuel_diff().alias("arrival_diff"))
    )
    diffs = with_previous(arrivals, "id", ("timestamp", *ARRIVAL_ORDER), ["fuel_level"])
    diffs = diffs.withColumn(
        "event_diff", col("fuel_level") - col("previous_fuel_level")
    )

    arrival_alert = col("arrival_diff") < threshold
    event_alert = col("event_diff") < threshold
    verdict = (
        when(arrival_alert & event_alert, "both")
        .when(arrival_alert, "arrival_only")
        .otherwise("event_only")
    )
    return diffs.filter(arrival_alert | event_alert).select(
        "message_id",
        "id",
        "timestamp",
        "arrival_diff",
        "event_diff",
        verdict.alias("verdict"),
    )
