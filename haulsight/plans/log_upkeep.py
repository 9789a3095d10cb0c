"""Log maintenance jobs: data quality, deduplication, re-enrichment, retention and backlog merges."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from haulsight.functions.fuel import is_fuel_level_in_range
from haulsight.functions.geo import has_valid_location, with_coordinates, wkt_point
from haulsight.functions.times import (
    HOUR,
    period_start,
    add_seconds,
    start_of_day,
    utc_day,
)
from haulsight.operators import decode
from haulsight.operators.joins import broadcast_if_small, lookup_join
from haulsight.operators.rows import first_row_per_key
from haulsight.plans.messages import Quarantine
from haulsight.plans.register import ENTRY_COLUMNS, enrich, enrichment_entries
from haulsight.plans.steps import LOG_ORDER, stamped
from haulsight.session import materialize, run_concurrently
from haulsight.sources.inputs import SCHEMAS
from haulsight.sources.tables import AppendTable, VersionedTable

LOG_SCHEMA = SCHEMAS["iot_log"]


def quality_report(log: DataFrame) -> DataFrame:
    """For each load day, count the rows with each data quality issue that affects the alert jobs."""
    issues = {
        "no_id": isnull("id"),
        "no_timestamp": isnull("timestamp"),
        "bad_fuel": ~is_fuel_level_in_range().eqNullSafe(True),
        "bad_location": ~has_valid_location(),
        "ahead": col("timestamp") > col("loaded_at"),
        "late": col("loaded_at") > add_seconds("timestamp", HOUR),
        "unenriched": isnull("type") & isnull("brand") & isnull("year"),
    }
    conditions = {
        "readings": lit(True),
        **issues,
        "stamped": ~issues["no_id"] & ~issues["no_timestamp"],
    }
    loads = log.withColumn("load_day", utc_day("loaded_at"))
    machine_counts = loads.groupBy("load_day", "id").agg(
        *(count_if(expr).alias(name) for name, expr in conditions.items())
    )
    totals = (F.sum(name).alias(name) for name in conditions)
    daily_counts = machine_counts.groupBy("load_day").agg(
        count("id").alias("machines"), *totals
    )

    first_loads = (
        stamped(loads)
        .groupBy("id", "timestamp")
        .agg(min_by("load_day", "log_id").alias("load_day"))
    )
    unique_counts = first_loads.groupBy("load_day").agg(count("*").alias("firsts"))
    duplicate_count = col("stamped") - coalesce("firsts", lit(0))
    return daily_counts.join(unique_counts, "load_day", "left").select(
        "load_day",
        "readings",
        "machines",
        *issues,
        duplicate_count.alias("same_instant"),
    )


def drop_duplicate_readings(log: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest-loaded row and counting all occurrences in ``copies``."""
    key_columns = ("id", "timestamp", "location")
    first_loaded = F.min(
        struct("loaded_at", "log_id", "fuel_level", *ENTRY_COLUMNS)
    ).alias("kept")
    deduplicated = log.groupBy(*key_columns, "fuel_level").agg(
        first_loaded, count("*").alias("copies")
    )
    return deduplicated.select(*key_columns, "kept.*", "copies")


def write_deduplicated_log(log: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated log to ``path``, partitioned by event date, and return it."""
    table = VersionedTable(
        log.sparkSession,
        path,
        f"{LOG_SCHEMA}, copies bigint, day date",
        partition_by=["day"],
    )
    table.replace(drop_duplicate_readings(log).withColumn("day", utc_day("timestamp")))
    return table.read().drop("day")


def reenrich(log: DataFrame, equipment: DataFrame, path: str) -> DataFrame:
    """Write the full log to ``path`` with the current equipment attributes, and return the rows that changed."""
    renamed_log = log.withColumnsRenamed(
        {name: f"old_{name}" for name in ENTRY_COLUMNS}
    )
    old_columns = [f"old_{name}" for name in ENTRY_COLUMNS]
    joined = lookup_join(
        renamed_log,
        enrichment_entries(equipment).withColumn("registered", lit(True)),
        ["id"],
    )
    is_registered = col("registered").isNotNull()
    updates = {
        name: when(is_registered, col(name)).otherwise(col(f"old_{name}"))
        for name in ENTRY_COLUMNS
    }
    VersionedTable(log.sparkSession, path, LOG_SCHEMA).replace(
        joined.withColumns(updates)
    )
    has_changed = is_registered & (struct(*old_columns) != struct(*ENTRY_COLUMNS))
    return joined.filter(has_changed).select(
        "log_id", "id", *old_columns, *ENTRY_COLUMNS
    )


class Retention:
    """Downsample the log by replacing readings before a cutoff date with hourly summaries per machine.

    Pass each run either the log retained by the previous run plus any rows loaded since, or the full log again.
    Previously summarised rows are not double-counted, and late-arriving rows are added to their hourly summary.
    Runs are therefore idempotent: a completed or interrupted run can safely be repeated.
    """

    PARTIAL_HOURS = (
        "id bigint, hour_start timestamp, readings bigint, min_fuel double, max_fuel double, fuel_total double, "
        "fuel_readings bigint, last_fix struct<timestamp: timestamp, log_id: bigint, location: string>, "
        "run int, keep_from date, last_loaded_at timestamp, checksum bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._hours = AppendTable(
            spark, f"{folder}/hourly_summaries", self.PARTIAL_HOURS
        )
        self.log = VersionedTable(spark, f"{folder}/iot_log", LOG_SCHEMA)

    def run(self, log: DataFrame, cutoff_date: dt.date) -> None:
        """Summarise the readings before ``cutoff_date`` and retain the rest.

        Raises ``ValueError`` without writing anything if the already summarised rows cannot be identified.
        """
        run_id = len(self._hours.loads())
        unsummarised = self._not_yet_summarised(log) if run_id else log
        is_expired = col("timestamp") < start_of_day(cutoff_date)
        valid_level = when(is_fuel_level_in_range(), col("fuel_level"))
        hourly_stats = (
            unsummarised.filter(is_expired)
            .groupBy("id", period_start("timestamp", HOUR).alias("hour_start"))
            .agg(
                count("*").alias("readings"),
                F.min(valid_level).alias("min_fuel"),
                F.max(valid_level).alias("max_fuel"),
                F.sum(valid_level).alias("fuel_total"),
                count(valid_level).alias("fuel_readings"),
                F.max(when(has_valid_location(), struct(*LOG_ORDER, "location"))).alias(
                    "last_fix"
                ),
                F.max("loaded_at").alias("last_loaded_at"),
                bit_xor(xxhash64("log_id")).alias("checksum"),
            )
        )
        self._hours.append(
            hourly_stats.withColumns(
                {"run": lit(run_id), "keep_from": lit(cutoff_date)}
            ),
            run_id,
        )
        self.log.replace(unsummarised.filter(~is_expired | isnull("timestamp")))

    def _not_yet_summarised(self, log: DataFrame) -> DataFrame:
        """Return the rows that no previous run has summarised.

        Each run covers the rows before its cutoff date, up to its ``loaded_at`` high-water mark. The log must
        contain all of a run's rows or none of them, which is verified by row count and checksum.
        """
        aggregations = (
            unix_micros(F.max("last_loaded_at")),
            F.sum("readings"),
            bit_xor("checksum"),
        )
        runs = sorted(
            self._hours.read().groupBy("run", "keep_from").agg(*aggregations).collect()
        )
        matched_run = when(lit(False), -1)
        for run_id, cutoff_date, last_loaded, *_ in runs:
            in_run = (col("timestamp") < start_of_day(cutoff_date)) & (
                unix_micros("loaded_at") <= last_loaded
            )
            matched_run = matched_run.when(in_run, run_id)

        actual_stats = (
            log.filter(matched_run.isNotNull())
            .groupBy(matched_run)
            .agg(count("*"), bit_xor(xxhash64("log_id")))
        )
        if mismatches := set(map(tuple, actual_stats.collect())) - {
            (run_id, *stats) for run_id, _, _, *stats in runs
        }:
            raise ValueError(
                f"the log has rows that were due in run {min(mismatches)[0]}, but not those it summarised"
            )
        return log.filter(matched_run.isNull())

    def summaries(self) -> DataFrame:
        """Return one row per machine and hour, aggregated across all runs."""
        return (
            self._hours.read()
            .groupBy("id", "hour_start")
            .agg(
                F.sum("readings").alias("readings"),
                F.min("min_fuel").alias("min_fuel"),
                F.max("max_fuel").alias("max_fuel"),
                try_divide(F.sum("fuel_total"), F.sum("fuel_readings")).alias(
                    "mean_fuel"
                ),
                F.max("last_fix")["location"].alias("last_location"),
            )
        )


class MergedLog:
    """A stored copy of the log into which raw message backlogs are merged without inserting duplicate readings."""

    SCHEMA = (
        "source string, source_id bigint, id bigint, timestamp timestamp, lon double, lat double, "
        "fuel_level double, type string, brand string, year date, location string, loaded_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendTable(spark, f"{folder}/iot_log", self.SCHEMA)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def start_from(self, log: DataFrame) -> None:
        """Initialise a new table from the log; an existing table is left unchanged."""
        source_columns = {"source": lit("log"), "source_id": col("log_id")}
        self.table.append(with_coordinates(log).withColumns(source_columns), "log")

    def merge(self, messages: DataFrame, equipment: DataFrame) -> None:
        """Insert readings not already in the table, matched by value, and quarantine invalid messages."""
        decoded = materialize(decode.decode(messages))
        run_concurrently(
            messages.sparkSession,
            lambda: self.quarantine.add(decoded),
            lambda: self._insert(self._missing(decode.readings(decoded)), equipment),
        )

    def _missing(self, readings: DataFrame) -> DataFrame:
        """Return the first delivery of each reading that is not yet in the table.

        Only stored rows from the same hours as the incoming readings are shuffled.
        """
        keys = list(decode.READING_COLUMNS)
        hour = period_start("timestamp", HOUR).alias("hour")
        incoming_hours = broadcast_if_small(readings.select("id", hour).distinct())
        existing = (
            self.table.read()
            .select(*keys, hour)
            .distinct()
            .join(incoming_hours, ["id", "hour"], "semi")
        )
        return first_row_per_key(readings, keys, decode.ARRIVAL_ORDER).join(
            existing, keys, "anti"
        )

    def _insert(self, readings: DataFrame, equipment: DataFrame) -> None:
        source_columns = {
            "source": lit("message"),
            "source_id": col("message_id"),
            "location": wkt_point("lon", "lat"),
            "loaded_at": col("publish_time"),
        }
        self.table.append(
            enrich(readings, equipment).withColumns(source_columns),
            f"messages-{len(self.table.loads())}",
        )
