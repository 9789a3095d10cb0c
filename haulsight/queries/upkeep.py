"""Maintenance jobs for the log, raw messages, trackers and equipment register."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from haulsight.operators.decode import decode
from haulsight.operators.rows import union_all
from haulsight.plans import (
    log_upkeep,
    messages,
    register,
    retirement,
    salvage,
    trackers,
    warehouse,
)
from haulsight.plans.daily import filter_by_load_range
from haulsight.session import new_scratch_path, materialize
from haulsight.sources.inputs import InputTables
from haulsight.sources.messages import MessageFiles


def _load_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = messages.Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.add(decode(InputTables(spark, data_dir).messages()))
    return quarantine.read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid message with its rejection reason.

    Returns one row per message, with the most basic ``reason`` that applies: ``empty``, ``not_utf8``,
    ``not_json_object``, ``missing_field``, ``wrong_type`` or ``out_of_range``. The stored table retains the raw
    payload for debugging the tracker.
    """
    return _load_quarantined_messages(spark, data_dir).drop("payload")


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined messages by correcting known firmware errors.

    Returns one row per rejected message that is valid after its listed ``repairs``, which cover single quotes,
    field name casing, quoted numbers, millisecond timestamps and swapped coordinates.
    """
    return salvage.repair_rejected_messages(_load_quarantined_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in tracker payloads.

    Returns one row per top-level field and JSON type, with its message count and first and last seen times. A new
    row signals a firmware change before it breaks ingestion.
    """
    return messages.schema_drift_report(InputTables(spark, data_dir).messages())


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log as tracker messages and read them back.

    Used to feed a test stream or backfill a new one. Returns the payload and its parsed values for each log row
    with a machine ID, a timestamp, a finite fuel level and a valid location.
    """
    topic_path = new_scratch_path(spark, "published")
    messages.publish(InputTables(spark, data_dir).log(), topic_path)
    return messages.parse_published_readings(MessageFiles(spark, topic_path).read())


def replay_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw messages as daily text files and decode the readings from the archive alone.

    The archive is lossless, so the log can be rebuilt from it after an outage or a decoder bug. Returns one row per
    valid message, with its delivery count in ``deliveries``.
    """
    archive = MessageFiles(spark, new_scratch_path(spark, "archive"))
    archive.write(InputTables(spark, data_dir).messages(), load="all")
    return messages.messages_to_log_readings(archive.read())


def log_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw messages into a copy of the log, inserting only missing readings.

    Backfills a gap without needing to know where it starts. Returns the merged table; ``source`` is ``log`` for
    existing rows and ``message`` for inserted rows.
    """
    inputs = InputTables(spark, data_dir)
    merged_log = log_upkeep.MergedLog(spark, new_scratch_path(spark, "merged-log"))
    merged_log.start_from(inputs.log())
    merged_log.merge(inputs.messages(), inputs.equipment())
    return merged_log.table.read().drop("location", "loaded_at")


def log_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and rewrite it partitioned by day.

    Rows are duplicates if their machine ID, timestamp, fuel level and location string match. The earliest loaded
    row is kept, and ``copies`` holds the original row count.
    """
    return log_upkeep.write_deduplicated_log(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "clean-log")
    )


def log_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the log from the current equipment register and return the changed rows.

    Readings loaded before their machine was registered or corrected distort reports grouped by type. Each row has
    the old and new values; rows for unregistered machines are left unchanged.
    """
    inputs = InputTables(spark, data_dir)
    return log_upkeep.reenrich(
        inputs.log(), inputs.equipment(), new_scratch_path(spark, "corrected-log")
    )


def log_retention_rollup(
    spark: SparkSession, data_dir: str, keep_from: dt.date = dt.date(2024, 1, 12)
) -> DataFrame:
    """Roll up old readings into hourly summaries and return the summaries.

    Readings before ``keep_from`` are replaced by one row per machine and hour, with the reading count, fuel level
    statistics and last valid location. The remaining rows are written unchanged as the new log.
    """
    retention = log_upkeep.Retention(spark, new_scratch_path(spark, "retention"))
    retention.run(InputTables(spark, data_dir).log(), keep_from)
    return retention.summaries()


def warehouse_named_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_through: dt.date = dt.date(2024, 1, 11),
) -> DataFrame:
    """Refresh the log, theft and speeding catalog tables twice and return their statistics after each refresh.

    Refresh 1 covers rows loaded through ``first_through``; refresh 2 covers all rows. Returns one row per
    ``refresh``, table and UTC reading date. A unique database name is generated if ``database`` is omitted.
    """
    database = database or f"fleet_{uuid.uuid4().hex}"
    log_df = InputTables(spark, data_dir).log()
    tables = warehouse.Warehouse(spark, new_scratch_path(spark, "warehouse"), database)
    stats_dfs = []
    for refresh, loaded_df in enumerate(
        (filter_by_load_range(log_df, through=first_through), log_df), start=1
    ):
        tables.refresh(loaded_df)
        stats_dfs.append(
            materialize(
                warehouse.daily_table_stats(spark, database).selectExpr(
                    f"{refresh} AS refresh", "*"
                )
            )
        )
    return union_all(stats_dfs)


def retired_machine_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the readings, raw messages and reviews of retired machines to archive tables.

    A machine is retired if its latest register change is a delete. Returns one row per table and machine, counted
    from the stored tables after archiving; ``live_rows`` and ``archived_rows`` sum to the original row count.
    """
    inputs = InputTables(spark, data_dir)
    archive = retirement.RetirementArchive(spark, new_scratch_path(spark, "retirement"))
    archive.start_from(inputs.log(), inputs.messages(), inputs.theft_reviews())
    archive.run(inputs.equipment_updates())
    return archive.account()


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the log by load day.

    Returns one row per load day and one column per check; a reading may fail several checks. A day-over-day spike
    suggests a broken loader or a bad firmware release.
    """
    return log_upkeep.quality_report(InputTables(spark, data_dir).log())


def equipment_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected register entry for each machine and its number of variants.

    Returns one row per machine. Conflicts resolve to the first row ordered by type, brand and year, nulls last.
    ``variants`` greater than one means the register needs correcting.
    """
    return register.first_match_report(InputTables(spark, data_dir).equipment())


def equipment_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge change data capture (CDC) records into a stored equipment register in batches.

    Returns one row per machine that is still registered, with the update that last changed it. The latest change
    takes precedence regardless of capture order.
    """
    inputs = InputTables(spark, data_dir)
    stored_register = register.StoredRegister(
        spark, new_scratch_path(spark, "register")
    )
    stored_register.start_from(inputs.equipment())
    stored_register.apply_in_batches(inputs.equipment_updates(), batches)
    return stored_register.read()


def equipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each machine's type, brand and year.

    Returns one row per machine ``version``, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null
    bound is open-ended. Supports point-in-time audits of the register.
    """
    inputs = InputTables(spark, data_dir)
    return register.write_scd2_history(
        inputs.equipment(),
        inputs.equipment_updates(),
        new_scratch_path(spark, "history"),
    )


def enrich_as_of_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the equipment register as of its event time.

    Without a point-in-time join, a late message would pick up changes from a later rebuild or sale. Returns one row
    per valid message; ``update_id`` identifies the change in effect, if any.
    """
    inputs = InputTables(spark, data_dir)
    return register.enrich_as_of_reading(
        inputs.messages(), inputs.equipment(), inputs.equipment_updates()
    )


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the equipment register with telemetry to find unregistered and non-reporting machines.

    Returns one row per machine found in the register, log or messages, with its row count in each. ``status`` is
    ``unregistered``, ``silent`` or ``reporting``.
    """
    inputs = InputTables(spark, data_dir)
    return register.register_coverage_report(
        inputs.equipment(), inputs.log(), inputs.messages()
    )


def tracker_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tracker's clock runs ahead, resets or goes backwards.

    Returns one row per machine. Clock errors cause false theft and speeding alerts and stall the daily speeding
    load, so affected trackers should be serviced first. Late delivery does not count as going backwards.
    """
    return trackers.clock_health_report(InputTables(spark, data_dir).log())


def shared_tracker_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that report two locations for the same timestamp at least three times.

    Trackers configured with the same ID trigger alerts on nearly every reading. Returns one row per shared ID, with
    the number of conflicting timestamps (``contested``), when they occurred and the distance between locations.
    """
    return trackers.detect_shared_ids(InputTables(spark, data_dir).log())


def swapped_axis_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows whose latitude and longitude are swapped, with the corrected location.

    A row is included if its stored location is outside every site but falls inside one when swapped. Left
    uncorrected, each such row would raise two speeding alerts.
    """
    inputs = InputTables(spark, data_dir)
    return trackers.swapped_axes(inputs.log(), inputs.zones())
