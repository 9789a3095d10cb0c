"""Streaming jobs that track each machine's latest status and detect inactive trackers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from haulsight.functions.times import add_seconds
from haulsight.operators import decode
from haulsight.operators.rows import last_per, max_timestamp_literal
from haulsight.sources.tables import AppendTable, MergeTable
from haulsight.streaming.job import BatchwiseJob, StreamJob
from haulsight.streaming.memory import LastFuelLevelStore


def _newest(readings: DataFrame) -> DataFrame:
    return last_per(readings, ["id"], ("timestamp", *decode.ARRIVAL_ORDER))


class LatestStatusStream(StreamJob):
    """Maintain a table of each machine's latest position and fuel level.

    This is a streaming aggregation in Spark's state store: it is partially aggregated before the shuffle and holds
    one row per machine. Future-dated messages are ignored so that clock skew can't block later status updates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = MergeTable(
            spark, self.path("status"), decode.READING_SCHEMA, _newest
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        updates = _newest(
            decode.decode_valid_readings(messages).filter("timestamp <= publish_time")
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if self.status.has(batch_id):
            # The state store commits only if the output is consumed, so a retried batch still needs a no-op write.
            updates.write.format("noop").mode("append").save()
        else:
            self.status.merge(updates, batch_id)


class SilenceStream(BatchwiseJob):
    """Emit one alert when a previously active tracker sends no messages for ``silence_seconds``.

    Timeouts are measured against the latest publish time of the whole stream, so an alert doesn't wait for the
    machine's next message, and a replay produces the same alerts as the live stream.
    """

    SCHEMA = "message_id bigint, id bigint, last_heard timestamp, alert_at timestamp, fuel_level double"

    def __init__(self, spark: SparkSession, folder: str, silence_seconds: int = 1800):
        super().__init__(spark, folder)
        self.silences = AppendTable(spark, self.path("silences"), self.SCHEMA)
        self._last = LastFuelLevelStore(spark, self.path("last_levels"))
        self._silence_seconds = silence_seconds

    def process(self, decoded: DataFrame, batch_id: int) -> None:
        readings = self.cache(decode.readings(decoded).drop("lon", "lat"))
        self._last.remember(readings, batch_id)
        columns = ("message_id", "publish_time", "fuel_level")
        steps = self._last.with_previous(readings, batch_id)
        closed_gaps = steps.filter(
            col("publish_time")
            > add_seconds("previous_publish_time", self._silence_seconds)
        )
        latest_messages = self._last.recall(before=batch_id + 1).select("id", *columns)
        candidates = latest_messages.union(
            closed_gaps.select("id", *(f"previous_{name}" for name in columns))
        )

        alert_at = add_seconds("publish_time", self._silence_seconds)
        is_due = alert_at < max_timestamp_literal(latest_messages, "publish_time")
        was_due = alert_at < max_timestamp_literal(
            self._last.recall(before=batch_id), "publish_time"
        )
        alerts = candidates.filter(is_due & ~was_due.eqNullSafe(True))
        self.silences.append(
            alerts.withColumns(
                {"last_heard": col("publish_time"), "alert_at": alert_at}
            ),
            batch_id,
        )
