"""Streaming jobs that maintain aggregate tables which late data can still update.

These tables accept arbitrarily late messages, so no watermark could bound the state of a windowed streaming
aggregation. Instead, each micro-batch is aggregated separately and merged into the table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_seconds,
    when,
    window,
)

from haulsight.functions.times import (
    DAY,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from haulsight.operators import decode
from haulsight.operators.sequence import merge_runs
from haulsight.operators.slices import SLICE_COLUMN
from haulsight.sources.tables import MergeTable
from haulsight.streaming.job import BatchwiseJob
from haulsight.streaming.memory import SeenMessageStore
from haulsight.thresholds import MAX_GAP_SECONDS

_LOGGER = logging.getLogger(__name__)

_LEVEL_SCHEMA = "messages bigint, min_fuel double, max_fuel double"
_LEVEL_AGGREGATIONS = {"messages": F.sum, "min_fuel": F.min, "max_fuel": F.max}


def _make_aggregator(
    keys: Sequence[str], aggregations: Mapping[str, Callable]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def _to_level_summaries(readings: DataFrame) -> DataFrame:
    level = col("fuel_level")
    return readings.withColumns(
        {"messages": lit(1).cast("bigint"), "min_fuel": level, "max_fuel": level}
    )


class FixedWindowStream(BatchwiseJob):
    """Aggregate each machine's deliveries in tumbling event-time windows."""

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 30):
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        self._table = MergeTable(
            spark,
            self.path(f"windows_{window_seconds}s"),
            f"id bigint, window_start timestamp, {_LEVEL_SCHEMA}, "
            "last struct<timestamp: timestamp, publish_time: timestamp, message_id: bigint, fuel_level: double>",
            _make_aggregator(
                ["id", "window_start"], _LEVEL_AGGREGATIONS | {"last": F.max}
            ),
        )

    def process(self, decoded: DataFrame, batch: int) -> None:
        summaries = _to_level_summaries(decode.readings(decoded)).withColumns(
            {
                "window_start": period_start("timestamp", self._window_seconds),
                "last": struct("timestamp", *decode.ARRIVAL_ORDER, "fuel_level"),
            }
        )
        self._table.merge(summaries, batch)

    def windows(self) -> DataFrame:
        return self._table.read().select(
            "id",
            "window_start",
            add_seconds("window_start", self._window_seconds).alias("window_end"),
            col("messages").alias("readings"),
            "min_fuel",
            "max_fuel",
            col("last.fuel_level").alias("last_fuel"),
        )


class LowFuelStream(BatchwiseJob):
    """Find machines that stayed low on fuel for an entire sliding window, ignoring brief gauge dips.

    The table holds one aggregate per machine and minute; these are rolled up into the overlapping windows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenMessageStore(spark, self.path("seen_messages"))
        self._minutes = MergeTable(
            spark,
            self.path("fuel_minutes"),
            f"id bigint, minute timestamp, {_LEVEL_SCHEMA}",
            _make_aggregator(["id", "minute"], _LEVEL_AGGREGATIONS),
        )

    def process(self, decoded: DataFrame, batch: int) -> None:
        readings = self.cache(decode.readings(decoded).drop("lon", "lat"))
        summaries = _to_level_summaries(self._seen.first_deliveries(readings, batch))
        self._minutes.merge(
            summaries.withColumn("minute", period_start("timestamp", MINUTE)), batch
        )

    def low_fuel(
        self, threshold: float = 30.0, window_minutes: int = 5, min_messages: int = 4
    ) -> DataFrame:
        windowed = self._minutes.read().withColumn(
            "window", window("minute", f"{window_minutes} minutes", "1 minute")
        )
        summaries = _make_aggregator(["id", "window"], _LEVEL_AGGREGATIONS)(windowed)
        return summaries.filter(
            (col("messages") >= min_messages) & (col("max_fuel") < threshold)
        ).select(
            "id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *_LEVEL_AGGREGATIONS,
        )


class WorkSessionStream(BatchwiseJob):
    """Group each machine's messages into work sessions separated by an inactivity gap.

    The table holds one aggregate per machine and period of ``gap_seconds``. All messages in a period belong to
    the same session, so late messages only add to the aggregates, and sessions are built by merging periods.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = MAX_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self._pause_seconds = gap_seconds
        self._seen = SeenMessageStore(spark, self.path("seen_messages"))
        self._periods = MergeTable(
            spark,
            self.path(f"work_periods_{gap_seconds}s"),
            f"id bigint, period bigint, started_at timestamp, ended_at timestamp, {_LEVEL_SCHEMA}",
            _make_aggregator(
                ["id", "period"],
                {"started_at": F.min, "ended_at": F.max} | _LEVEL_AGGREGATIONS,
            ),
        )

    def process(self, decoded: DataFrame, batch: int) -> None:
        readings = self.cache(decode.readings(decoded).drop("lon", "lat"))
        summaries = _to_level_summaries(self._seen.first_deliveries(readings, batch))
        ts = col("timestamp")
        period_columns = {
            "period": period_index(ts, self._pause_seconds),
            "started_at": ts,
            "ended_at": ts,
        }
        self._periods.merge(summaries.withColumns(period_columns), batch)

    def sessions(self) -> DataFrame:
        by_day = self._periods.read().withColumn(
            SLICE_COLUMN, period_index("started_at", DAY)
        )
        return merge_runs(
            by_day,
            ["id"],
            add_seconds("started_at", -self._pause_seconds),
            _LEVEL_AGGREGATIONS,
        )


def log_flow(batch: int, read: int, rejected: int) -> None:
    _LOGGER.info("micro-batch %d: read %d messages, rejected %d", batch, read, rejected)


class FlowMetricsStream(BatchwiseJob):
    """Compute per-minute stream metrics: volume, redeliveries, rejected messages and delay.

    ``report`` is called after each micro-batch with the batch ID and the counts of read and rejected messages.
    """

    _COUNTS = ("deliveries", "messages", "rejected", "payload_bytes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        report: Callable[[int, int, int], None] = log_flow,
    ):
        super().__init__(spark, folder)
        self._report = report
        self._seen = SeenMessageStore(spark, self.path("seen_messages"))
        self.minutes = MergeTable(
            spark,
            self.path("flow_minutes"),
            "minute_start timestamp, deliveries bigint, messages bigint, rejected bigint, "
            "payload_bytes bigint, max_delay_seconds bigint",
            _make_aggregator(
                ["minute_start"],
                dict.fromkeys(self._COUNTS, F.sum) | {"max_delay_seconds": F.max},
            ),
        )

    def process(self, decoded: DataFrame, batch: int) -> None:
        delay = when(
            col("valid"), unix_seconds("publish_time") - unix_seconds("timestamp")
        )
        deliveries = self.cache(
            decoded.select(
                *decode.ARRIVAL_ORDER, "valid", "payload_bytes", delay.alias("delay")
            )
        )
        message_stats = deliveries.groupBy("message_id").agg(
            period_start(F.min("publish_time"), MINUTE).alias("minute_start"),
            count("*").alias("deliveries"),
            count_if(~col("valid")).alias("rejected"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("delay").alias("max_delay_seconds"),
        )
        seen_messages = self._seen.exchange(deliveries, batch).withColumn(
            "messages", lit(0).cast("bigint")
        )
        metrics = message_stats.join(seen_messages, "message_id", "left").fillna(
            {"messages": 1}
        )
        self.write_all(
            lambda: self.minutes.merge(metrics, batch),
            lambda: self._report(
                batch, *deliveries.agg(count("*"), count_if(~col("valid"))).first()
            ),
        )
