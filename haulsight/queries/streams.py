"""Streaming jobs, each run until the backlog of stored messages is drained."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulsight.operators.rows import union_all
from haulsight.plans.messages import log_to_messages
from haulsight.session import new_scratch_path
from haulsight.sources import topics
from haulsight.sources.backlog import Backlog
from haulsight.sources.inputs import SCHEMAS, InputTables
from haulsight.sources.messages import file_stream
from haulsight.sources.tables import AppendTable
from haulsight.streaming import (
    compaction,
    deduplicate,
    enrichment,
    fuel,
    motion,
    status,
    summaries,
    telemetry,
)


def _message_backlog(spark: SparkSession, data_dir: str) -> Backlog:
    return Backlog(spark, InputTables(spark, data_dir).path("gps_messages"))


def telemetry_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming application and return the union of its log, theft and quarantine tables.

    Valid deliveries are written to ``iot_log`` and invalid ones to ``quarantine``; fuel drops are also written to
    ``fuel_theft``. ``sink`` identifies the table, and columns missing from a table are null. This is the production
    job.
    """
    job = telemetry.TelemetryStream(
        spark,
        new_scratch_path(spark, "telemetry"),
        InputTables(spark, data_dir).equipment,
    )
    job.drain(_message_backlog(spark, data_dir))
    reading_cols = ("message_id", "id", "timestamp", "fuel_level")
    sinks = {
        "iot_log": job.iot_log.read().select(*reading_cols, "type", "brand", "year"),
        "fuel_theft": job.fuel_theft.read().select(*reading_cols, "fuel_diff"),
        "quarantine": job.quarantine.read().select("message_id"),
    }
    return union_all(
        df.select(lit(sink).alias("sink"), "*") for sink, df in sinks.items()
    )


def messages_to_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, then the speeding job on its log, and return the alerts from both.

    Runs the pipeline end to end, from raw payloads to alerts. Returns one row per alert: ``kind`` is ``fuel_theft``,
    with the fuel level change as ``value``, or ``speeding``, with the speed as ``value``.
    """
    output_dir = new_scratch_path(spark, "end-to-end")
    return telemetry.run_end_to_end(
        spark,
        _message_backlog(spark, data_dir),
        InputTables(spark, data_dir).equipment,
        output_dir,
    )


def stream_enrich_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading from the equipment register and append it to the log.

    Returns one row per valid delivery, so redeliveries produce duplicates. Type, brand and year are denormalized to
    avoid a join in downstream reports; they are null for unregistered machines.
    """
    job = enrichment.LogStream(
        spark,
        new_scratch_path(spark, "log-stream"),
        InputTables(spark, data_dir).equipment,
    )
    job.drain(_message_backlog(spark, data_dir))
    return job.iot_log.read().drop("publish_time")


def stream_log_compaction(
    spark: SparkSession, data_dir: str, micro_batches: int = 3
) -> DataFrame:
    """Compact the log into one partition per publish day while the stream is still writing to it.

    Messages arrive in at least ``micro_batches`` batches, each compacted during the next. Returns the same rows as
    ``stream_enrich_to_log``, plus ``publish_time`` and ``load_day``. The compacted layout lets daily jobs read only
    the partitions they need instead of one directory per minute.
    """
    inputs = InputTables(spark, data_dir)
    job = enrichment.LogStream(
        spark, new_scratch_path(spark, "compacted-log"), inputs.equipment
    )
    return compaction.replay_and_compact(
        job, Backlog(spark, inputs.path("gps_messages"), micro_batches)
    ).read()


def topic_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log to a topic, keyed by machine, and replay it through the theft detector.

    The topic is file-backed. Each micro-batch (``portion``) reads a third of the records or 500, whichever is larger.
    Returns one row per valid record, with its source ``log_id`` and ``fuel_diff`` from the machine's previous record.
    """
    output_dir = new_scratch_path(spark, "topic-replay")
    topic = topics.TopicFolder(spark, f"{output_dir}/topics")
    topic.publish(topics.to_kafka(log_to_messages(InputTables(spark, data_dir).log())))
    subscription = topics.Subscription(
        records_per_portion=max(500, math.ceil(topic.end_offset() / 3))
    )
    job = fuel.TopicTheftStream(spark, output_dir)
    job.drain(
        topics.TopicBacklog(
            spark, f"{output_dir}/topics", subscription, with_envelope=True
        )
    )
    return job.readings.read()


def stream_enrich_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading from the equipment register snapshot as of the start of its publish hour.

    Returns one row per valid delivery, with that hour as ``snapshot_at``. Register updates reach the log within an
    hour without a restart, and replays are deterministic.
    """
    inputs = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "snapshot-log-stream")
    job = enrichment.SnapshotLogStream(
        spark, output_dir, inputs.equipment, inputs.equipment_updates
    )
    job.drain(_message_backlog(spark, data_dir))
    columns = (
        "message_id",
        "id",
        "timestamp",
        "fuel_level",
        "snapshot_at",
        "type",
        "brand",
        "year",
    )
    return job.iot_log.read().select(*columns)


def stream_fuel_theft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a machine's fuel level drops by more than 10 from its previous message in arrival order.

    Returns one row per alert, with its location and a negative ``fuel_diff``. Messages are not buffered, so alerts
    are immediate at the cost of occasional false positives when messages arrive out of order.
    """
    job = fuel.FuelTheftStream(spark, new_scratch_path(spark, "theft-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.fuel_theft.read().drop("from_log")


def stream_fuel_theft_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the theft stream with its state initialized from the latest fuel levels in the log.

    Without initial state, a new deployment would miss a drop in each machine's first message. ``from_log`` flags
    alerts computed against a level from the log.
    """
    job = fuel.FuelTheftStream(spark, new_scratch_path(spark, "warm-theft-stream"))
    job.warm_start(InputTables(spark, data_dir).log())
    job.drain(_message_backlog(spark, data_dir))
    return job.fuel_theft.read().drop("lon", "lat", "location")


def stream_fuel_theft_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fuel theft in event-time order, with ten minutes of allowed lateness.

    Latency is higher than in ``stream_fuel_theft_alerts``, but out-of-order messages cause no false positives.
    Messages that exceed the allowed lateness or are future-dated go to a side table. Returns one row per alert.
    """
    job = fuel.OrderedFuelTheftStream(
        spark, new_scratch_path(spark, "ordered-theft-stream")
    )
    job.drain(_message_backlog(spark, data_dir))
    job.flush()
    return job.fuel_theft.read()


def stream_restart_fuel_changes(
    spark: SparkSession,
    data_dir: str,
    redeploy_at: dt.datetime = dt.datetime(2024, 1, 16, 12, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Simulate a redeployment by stopping the fuel stream at ``redeploy_at`` and restarting it.

    Returns one row per valid message, with its fuel level change and the ``run`` that wrote it. Run 2 resumes from
    the checkpoint and fuel level state of run 1. Run 3 has no new messages and writes nothing.
    """
    output_dir = new_scratch_path(spark, "fuel-change-stream")
    messages = InputTables(spark, data_dir).messages()
    source_table = AppendTable(spark, f"{output_dir}/inbox", SCHEMAS["gps_messages"])

    def run_stream(run_id: int) -> fuel.FuelChangeStream:
        job = fuel.FuelChangeStream(spark, output_dir, run_id)
        job.drain(file_stream(spark, source_table.folder.path))
        return job

    is_before_redeploy = col("publish_time") < redeploy_at
    for run_id, run_filter in enumerate(
        (is_before_redeploy, ~is_before_redeploy), start=1
    ):
        source_table.append(messages.filter(run_filter), run_id)
        run_stream(run_id)
    return run_stream(3).fuel_changes.read()


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise speeding alerts as messages arrive.

    Returns one row per in-order message whose speed since the previous one exceeds 40 m/s. Late, duplicate and
    future-dated messages are skipped because their speeds would be meaningless.
    """
    job = motion.SpeedingStream(spark, new_scratch_path(spark, "speeding-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.speeding.read()


def stream_theft_then_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fuel drop to speeding by the same machine within the next 30 minutes.

    Speeding after a fuel drop marks a high-priority alert. Returns one row per matched drop, with the first speeding
    event after it. Both are computed between consecutive in-order messages.
    """
    job = motion.SpeedingAfterTheftStream(
        spark, new_scratch_path(spark, "getaway-stream")
    )
    job.drain(_message_backlog(spark, data_dir))
    return job.getaways.read()


def stream_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a geofence event each time a machine enters or exits a work zone.

    Returns one row per in-order message and zone whose boundary was crossed since the previous message;
    ``direction`` is ``enter`` or ``exit``. Exiting a ``lease`` zone means the machine has left its site.
    """
    job = motion.ZoneCrossingStream(
        spark,
        new_scratch_path(spark, "crossing-stream"),
        InputTables(spark, data_dir).zones,
    )
    job.drain(_message_backlog(spark, data_dir))
    return job.crossings.read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across redeliveries and resends.

    Messages are duplicates if all five parsed values are equal, regardless of formatting. Returns one row per
    reading, taken from its first message, so downstream aggregates do not double count.
    """
    job = deduplicate.DeduplicationStream(
        spark, new_scratch_path(spark, "deduplication-stream")
    )
    job.drain(_message_backlog(spark, data_dir))
    return job.readings.read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest position and fuel level for each machine.

    Returns one row per machine, for a live map. Late messages never overwrite a newer reading, and future-dated
    messages are ignored.
    """
    job = status.LatestStatusStream(spark, new_scratch_path(spark, "status-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.status.read().select(
        "id", "message_id", "timestamp", "lon", "lat", "fuel_level"
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a tracker sends no messages for 30 minutes.

    Inactivity may mean a thief unplugged the tracker. Returns one row per gap, with the last message received and
    the time the alert was due. Timeouts use the stream's latest publish time, not wall-clock time.
    """
    job = status.SilenceStream(spark, new_scratch_path(spark, "silence-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.silences.read()


def stream_windows_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each machine's messages in 30-second tumbling windows.

    Returns one row per machine and event-time window, with the delivery count and the minimum, maximum and last fuel
    level. Late messages update their window with no lateness limit.
    """
    job = summaries.FixedWindowStream(spark, new_scratch_path(spark, "window-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.windows()


def stream_low_fuel_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which a machine stayed low on fuel.

    Used to dispatch the fuel truck. Windows slide by one minute and qualify if they have at least four messages,
    all with a level below 30, so a single low reading does not trigger a dispatch.
    """
    job = summaries.LowFuelStream(spark, new_scratch_path(spark, "low-fuel-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.low_fuel()


def stream_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings using a five-minute inactivity gap.

    Returns one row per session with its start, end, message count and fuel level range, as a record of shifts
    worked. A late message may extend a session or merge two.
    """
    job = summaries.WorkSessionStream(spark, new_scratch_path(spark, "session-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.sessions()


def stream_flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute volume, redelivery, rejection and latency metrics for the stream.

    Returns one row per minute of publish time, for the operations dashboard. ``deliveries`` minus ``messages`` is
    the redelivery count. Counts are also logged at the end of each micro-batch.
    """
    job = summaries.FlowMetricsStream(spark, new_scratch_path(spark, "flow-stream"))
    job.drain(_message_backlog(spark, data_dir))
    return job.minutes.read()
