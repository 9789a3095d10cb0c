"""Daily incremental loads of the speeding table: a high-watermark append, its audit, and a late-data upsert."""

import datetime as dt
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from haulsight.functions.geo import with_coordinates
from haulsight.functions.numbers import floor_divide
from haulsight.functions.times import HOUR, period_index, utc_day
from haulsight.operators.joins import broadcast_if_small, fits_broadcast
from haulsight.operators.rows import last_per, max_timestamp_literal, union_all
from haulsight.operators.sequence import with_previous
from haulsight.plans.daily import DailyJob, filter_by_load_range, filter_by_load_days
from haulsight.plans.speeding import SPEEDING_SCHEMA, speeding_alerts
from haulsight.plans.steps import LOG_ORDER, stamped, with_speeds
from haulsight.session import materialize, materialize_if_large, run_concurrently
from haulsight.sources.tables import AppendTable, MergeTable, PeriodTable
from haulsight.sources.views import define_view, quote_qualified_name
from haulsight.thresholds import SPEED_LIMIT


class HighWatermarkLoad(DailyJob):
    """Append alerts for readings that are newer than the latest stored alert.

    This is cheap but lossy: the first reading above the watermark has no predecessor, late readings below it
    are never evaluated, and one future-dated alert caused by clock skew stalls the load for the whole fleet.
    :func:`audit_speeding_alerts` reports the discrepancies, and :class:`LateRowUpsert` avoids them.
    """

    SCHEMA = (
        "log_id bigint, run_day date, high_watermark timestamp, id bigint, timestamp timestamp, "
        "location string, speed double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPEED_LIMIT
    ):
        self.speeding = AppendTable(spark, f"{folder}/speeding", self.SCHEMA)
        self.threshold = threshold

    def run(self, log: DataFrame, day: dt.date) -> None:
        if self.speeding.has(day):
            return
        watermark = max_timestamp_literal(self.speeding.read(), "timestamp")
        is_newer = watermark.isNull() | (col("timestamp") > watermark)
        alerts = speeding_alerts(
            filter_by_load_range(log, through=day).filter(is_newer), self.threshold
        )
        self.speeding.append(
            alerts.withColumns({"run_day": lit(day), "high_watermark": watermark}), day
        )


def audit_speeding_alerts(
    log: DataFrame, stored_alerts: DataFrame, threshold: float = SPEED_LIMIT
) -> DataFrame:
    """Reconcile stored alerts against a full recomputation and return the ``missed`` and ``spurious`` ones."""
    alert = struct("id", "timestamp", "speed")
    expected = speeding_alerts(log, threshold).select("log_id", alert.alias("full"))
    joined = expected.join(
        stored_alerts.select("log_id", alert.alias("stored")), "log_id", "full"
    )
    finding = when(col("stored").isNull(), "missed").when(
        col("full").isNull(), "spurious"
    )
    findings = joined.select(
        "log_id", coalesce("full", "stored").alias("alert"), finding.alias("finding")
    )
    return findings.filter("finding IS NOT NULL").select(
        "log_id", "alert.id", "alert.timestamp", "finding", "alert.speed"
    )


class LateRowUpsert(DailyJob):
    """Upsert alerts so that the speeding table matches a full recomputation, however late readings arrive.

    A new reading changes only its own speed and that of the next reading. To find adjacent readings without
    re-sorting the history, each run stores a boundary index (*outline*) of its load: every machine's first and last
    reading per hour, per day and per 32 days. Hourly boundaries are partitioned by day, and daily boundaries by
    32-day period. A run reads only the periods that contain its new readings, and rereads only the affected hours
    of the log, filtered by load day. The adjacent readings also determine which alerts existed before the run,
    which avoids scanning the stored alerts but requires all runs on a table to use the same ``threshold``.
    """

    CHANGES = "run_day date, log_id bigint, action string, id bigint, timestamp timestamp, speed double, location string"
    _READING = "struct<timestamp: timestamp, log_id: bigint, location: string>"
    _OUTLINE = (
        f"id bigint, span bigint, load_day date, first {_READING}, last {_READING}"
    )
    _HOURS_PER_SPAN = (1, 24, 24 * 32)

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPEED_LIMIT
    ):
        self.changes = AppendTable(spark, f"{folder}/speeding_changes", self.CHANGES)
        self._alerts = MergeTable(
            spark,
            f"{folder}/speeding",
            f"{SPEEDING_SCHEMA}, run_day date, action string",
            lambda df: last_per(df, ["log_id"], ["run_day"]),
        )
        self._outlines = PeriodTable(
            spark, f"{folder}/processed_hours", self._OUTLINE, self._ends
        )
        self.threshold = threshold

    def speeding(self) -> DataFrame:
        """Return the current alerts, excluding tombstones."""
        return (
            self._alerts.read().filter("action != 'delete'").drop("run_day", "action")
        )

    def name_as(self, name: str) -> None:
        """Register the current alerts in the catalog as ``name``, and their change log as ``<name>_changes``."""
        self.changes.name_as(f"{name}_changes")
        latest_changes_sql = f"SELECT max_by(struct(*), run_day) AS alert FROM {quote_qualified_name(f'{name}_changes')} GROUP BY log_id"
        columns = ", ".join(
            f"alert.{column}" for column in StructType.fromDDL(SPEEDING_SCHEMA).names
        )
        current_alerts_sql = f"SELECT {columns} FROM ({latest_changes_sql}) WHERE alert.action != 'delete'"
        define_view(
            self.changes.spark, name, current_alerts_sql, self._alerts.folder.uri()
        )

    def processed_through(self) -> dt.date | None:
        """Return the last load day that is fully reflected in the table."""
        step = self._alerts.last_step()
        return None if step is None else dt.date.fromordinal(step)

    def run(self, log: DataFrame, day: dt.date) -> None:
        last_processed = self.processed_through()
        if last_processed is not None and day <= last_processed:
            return
        # Resume any interrupted run first: its stored changes are valid only for the current table state.
        for run_day in map(dt.date.fromisoformat, self.changes.loads()):
            if (last_processed or dt.date.min) < run_day < day:
                self._advance(log, last_processed, run_day)
                last_processed = run_day
        self._advance(log, last_processed, day)

    def _advance(
        self, log: DataFrame, last_processed: dt.date | None, day: dt.date
    ) -> None:
        start_day = (
            None if last_processed is None else last_processed + dt.timedelta(days=1)
        )
        start_step = start_day.toordinal() if start_day else 0
        new_readings = materialize_if_large(
            self._by_hour(filter_by_load_range(log, since=start_day, through=day))
        )
        new_boundaries = materialize(self._outline(new_readings))
        slots = self._outlines.slots_of(new_boundaries)

        def write_changes() -> None:
            if not self.changes.has(day):
                readings = new_readings.withColumn("is_new", lit(True))
                if last_processed is not None:
                    neighbours = self._neighbours(
                        new_boundaries, self._outlines.read(slots, start_step), log
                    )
                    readings = union_all(
                        [readings, neighbours.withColumn("is_new", lit(False))]
                    )
                self.changes.append(
                    self._changes(readings).withColumn("run_day", lit(day)), day
                )

        write_boundaries = partial(
            self._outlines.add, new_boundaries, slots, day.toordinal(), start_step
        )
        run_concurrently(log.sparkSession, write_changes, write_boundaries)
        self._alerts.merge(self.changes.read_loads([day]), day.toordinal())

    @staticmethod
    def _by_hour(log: DataFrame) -> DataFrame:
        hour = period_index("timestamp", HOUR).alias("span")
        load_day = utc_day("loaded_at").alias("load_day")
        return stamped(log).select(
            "id", hour, "timestamp", "log_id", "location", load_day
        )

    @staticmethod
    def _ends(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in ("first", "last")]
        return df.groupBy(*keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

    def _outline(self, new_readings: DataFrame) -> DataFrame:
        """Index boundary readings by ``span`` and parent ``period`` at each granularity; hours also by ``load_day``."""
        reading = struct("timestamp", "log_id", "location")
        hourly_boundaries = self._ends(
            new_readings.select(
                "id", "span", "load_day", reading.alias("first"), reading.alias("last")
            )
        )
        spans = [
            *(
                floor_divide(col("span"), span_hours)
                for span_hours in self._HOURS_PER_SPAN
            ),
            lit(0),
        ]
        index_keys = (
            struct(
                (parent_span * len(self._HOURS_PER_SPAN) + level)
                .cast("bigint")
                .alias("period"),
                span.alias("span"),
                when(lit(level == 0), col("load_day")).alias("load_day"),
            )
            for level, (span, parent_span) in enumerate(pairwise(spans))
        )
        return hourly_boundaries.select(
            "id", "first", "last", inline(array(*index_keys))
        )

    def _neighbours(
        self, new_boundaries: DataFrame, stored_boundaries: DataFrame, log: DataFrame
    ) -> DataFrame:
        """Return enough previously loaded rows to determine each new row's predecessor and successor."""

        def filter_affected(df: DataFrame, *keys: str) -> DataFrame:
            return df.join(
                broadcast_if_small(new_boundaries.select(*keys)), list(keys), "semi"
            )

        # Materialize these results regardless of size: each is read several times alongside the new rows.
        nearby_boundaries = materialize(
            filter_affected(stored_boundaries, "id", "period")
        )
        boundary_readings = nearby_boundaries.select(
            "id", inline(array_distinct(array("first", "last")))
        )
        # If a load day has only one reading for an hour, the boundary readings already include it.
        affected_hours = filter_affected(
            nearby_boundaries.filter("load_day IS NOT NULL AND first != last"),
            "id",
            "period",
            "span",
        )
        hours_to_reload = materialize(affected_hours.select("id", "span", "load_day"))
        load_days = hours_to_reload.agg(collect_set("load_day")).first()[0]
        if not load_days:
            return boundary_readings
        # Without a broadcast hint, Spark shuffles entire load days before it detects that the other side is small.
        reload_keys = (
            broadcast(hours_to_reload)
            if fits_broadcast(hours_to_reload)
            else hours_to_reload
        )
        existing_readings = self._by_hour(filter_by_load_days(log, load_days)).join(
            reload_keys, hours_to_reload.columns, "semi"
        )
        return union_all([boundary_readings, materialize(existing_readings)])

    def _changes(self, readings: DataFrame) -> DataFrame:
        """Compute the alert inserts, updates and deletes caused by new readings.

        When an existing row now follows a new one, its former predecessor is also in ``readings``, so its
        prior alert state can be recomputed.
        """
        steps = with_previous(
            readings,
            "id",
            LOG_ORDER,
            ("timestamp", "lon", "lat", "is_new"),
            derive=with_coordinates,
        )
        is_alert = coalesce(col("speed") > self.threshold, lit(False))
        may_change = when(col("is_new"), is_alert).otherwise(col("previous_is_new"))
        existing_readings = readings.filter("NOT is_new")
        existing_steps = with_previous(
            existing_readings,
            "id",
            LOG_ORDER,
            ("timestamp", "lon", "lat"),
            derive=with_coordinates,
        )
        existing_alerts = (
            with_speeds(existing_steps)
            .filter(is_alert)
            .select("log_id", lit(True).alias("stands"))
        )
        candidates = (
            with_speeds(steps)
            .filter(may_change)
            .join(existing_alerts, "log_id", "left")
        )
        changes = candidates.withColumns(
            {"action": self._action(is_alert), "speed": when(is_alert, col("speed"))}
        )
        return changes.filter("action IS NOT NULL")

    @staticmethod
    def _action(is_alert: Column) -> Column:
        was_alert = col("stands").isNotNull()
        return (
            when(was_alert & is_alert, "update")
            .when(was_alert, "delete")
            .when(is_alert, "insert")
        )
