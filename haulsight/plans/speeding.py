"""Speeding alerts and reports based on the speed between consecutive readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from haulsight.functions.times import add_seconds
from haulsight.operators.joins import join_null_safe
from haulsight.operators.sequence import merge_runs
from haulsight.plans.steps import log_steps
from haulsight.session import materialize
from haulsight.sources.tables import VersionedTable
from haulsight.thresholds import SPEED_LIMIT

SPEEDING_SCHEMA = (
    "log_id bigint, id bigint, timestamp timestamp, location string, speed double"
)


def step_speeds(log: DataFrame) -> DataFrame:
    """Return each reading with the distance, elapsed time and speed since the machine's previous reading."""
    return log_steps(log).select(
        "log_id", "id", "timestamp", "previous_log_id", "seconds", "metres", "speed"
    )


def speeding_alerts(log: DataFrame, threshold: float = SPEED_LIMIT) -> DataFrame:
    """Return the log steps whose speed exceeds ``threshold`` metres per second."""
    return log_steps(log).filter(col("speed") > threshold)


def backfill(
    log: DataFrame, path: str, threshold: float = SPEED_LIMIT, name: str | None = None
) -> DataFrame:
    """Overwrite the speeding table at ``path`` with alerts from the full log and return its contents.

    If ``name`` is given, register the table in the catalog for SQL readers. The entry also reflects later backfills.
    """
    table = VersionedTable(log.sparkSession, path, SPEEDING_SCHEMA)
    if name:
        table.name_as(name)
    table.replace(speeding_alerts(log, threshold))
    return table.read()


def merge_speeding_episodes(
    log: DataFrame, threshold: float = SPEED_LIMIT, max_gap_seconds: int = 60
) -> DataFrame:
    """Sessionize each machine's alerts into episodes so that each incident is reported once."""
    alerts = speeding_alerts(log, threshold).withColumns(
        {
            "started_at": col("timestamp"),
            "ended_at": col("timestamp"),
            "alerts": lit(1),
            "top_speed": col("speed"),
        }
    )
    lookback_start = add_seconds("timestamp", -max_gap_seconds)
    return merge_runs(
        alerts, ["id"], lookback_start, {"alerts": F.sum, "top_speed": F.max}
    )


def rank_speeding_machines(
    log: DataFrame, top_n: int = 10, threshold: float = SPEED_LIMIT
) -> DataFrame:
    """Return the ``top_n`` machines of each type by alert count, with their share of that type's alerts."""
    by_machine = speeding_alerts(log, threshold).groupBy("type", "id")
    machines = materialize(
        by_machine.agg(count("*").alias("alerts"), F.max("speed").alias("top_speed"))
    )
    # Spark applies the row_number limit before the shuffle, so a skewed type never sends all its rows to one task.
    rank = row_number().over(Window.partitionBy("type").orderBy(desc("alerts"), "id"))
    top_machines = machines.withColumn("place", rank).filter(col("place") <= top_n)
    totals = machines.groupBy("type").agg(F.sum("alerts").alias("type_alerts"))
    share = col("alerts") / col("type_alerts")
    return join_null_safe(top_machines, totals, "type").select(
        "type", "place", "id", "alerts", "top_speed", share.alias("share")
    )
