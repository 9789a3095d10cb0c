"""Equipment register deduplication, change history and reading enrichment."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from haulsight.functions.times import year_to_date
from haulsight.operators.decode import decode_valid_readings
from haulsight.operators.joins import as_of_join, lookup_join
from haulsight.operators.rows import last_per, union_all
from haulsight.operators.sequence import (
    with_following_min,
    with_previous,
    with_running_sums,
)
from haulsight.session import materialize_if_large
from haulsight.sources.tables import MergeTable, VersionedTable

ENTRY_COLUMNS = ("type", "brand", "year")
HISTORY_SCHEMA = "id bigint, version int, valid_from timestamp, valid_to timestamp, type string, brand string, year int"


def _first_entry() -> Column:
    """Return a group's minimum (type, brand, year) with nulls last; a plain struct would sort them first."""
    sort_fields = (
        field
        for name in ENTRY_COLUMNS
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    )
    return F.min(struct(*sort_fields)).alias("entry")


def _entry_field_paths(*names: str) -> list[str]:
    return [f"entry.{name}" for name in names]


def _with_year_as_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("year", year_to_date("year"))


def deduplicate_equipment(equipment: DataFrame) -> DataFrame:
    """Keep the first row per machine in sort order, since manually entered register rows can conflict."""
    return (
        equipment.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(_first_entry())
        .select("id", *_entry_field_paths(*ENTRY_COLUMNS))
    )


def enrichment_entries(equipment: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_equipment` and convert the year to a date to match the log schema."""
    return _with_year_as_date(deduplicate_equipment(equipment))


def enrich(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Add each machine's type, brand and year (null if unregistered) without dropping or duplicating readings."""
    return lookup_join(readings, enrichment_entries(equipment), ["id"])


def first_match_report(equipment: DataFrame) -> DataFrame:
    """Report each machine's enrichment entry with its counts of register rows and distinct variants."""
    variants = equipment.filter("id IS NOT NULL").groupBy("id", *ENTRY_COLUMNS).count()
    machines = variants.groupBy("id").agg(
        _first_entry(),
        F.sum("count").alias("register_rows"),
        count("*").alias("variants"),
    )
    return _with_year_as_date(
        machines.select(
            "id", *_entry_field_paths(*ENTRY_COLUMNS), "register_rows", "variants"
        )
    )


def changes(equipment: DataFrame, updates: DataFrame) -> DataFrame:
    """Combine the register and its updates into a change log with at most one row per machine and timestamp.

    Initial entries have null ``changed_at`` and ``update_id``. Deletes have null attributes.
    """
    latest_updates = last_per(updates, ["id", "changed_at"], ["update_id"])
    normalized_updates = latest_updates.withColumns(
        {name: when(~col("removed"), col(name)) for name in ENTRY_COLUMNS}
    )
    return union_all(
        [
            normalized_updates,
            deduplicate_equipment(equipment).withColumn("removed", lit(False)),
        ]
    )


def join_entries_as_of(
    df: DataFrame, time_col: str, register_changes: DataFrame
) -> DataFrame:
    """Add the register entry in effect at ``time_col`` and its ``update_id``. Rows of ``df`` must be distinct."""
    entry_versions = register_changes.drop("removed").withColumnRenamed(
        "changed_at", time_col
    )
    matched = as_of_join(df, entry_versions, "id", time_col, tie_break="update_id")
    return _with_year_as_date(
        matched.select(*df.columns, *_entry_field_paths("update_id", *ENTRY_COLUMNS))
    )


def enrich_as_of_reading(
    messages: DataFrame, equipment: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich each valid message with the register entry in effect at its event time, regardless of arrival time."""
    readings = materialize_if_large(
        decode_valid_readings(messages)
        .select("message_id", "id", "timestamp")
        .distinct()
    )
    return join_entries_as_of(
        readings, "timestamp", materialize_if_large(changes(equipment, updates))
    )


def build_scd2_history(equipment: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a machine was registered with unchanged values."""
    change_micros = coalesce(unix_micros("changed_at"), lit(-(2**63)))
    entry = when(~col("removed"), struct(*ENTRY_COLUMNS))
    states = changes(equipment, updates).select(
        "id", "changed_at", change_micros.alias("moment"), entry.alias("entry")
    )
    order = ["moment"]
    transitions = with_previous(
        materialize_if_large(states), "id", order, ["entry"]
    ).filter("NOT entry <=> previous_entry")
    versioned = with_running_sums(
        transitions, "id", order, version=col("entry").isNotNull().cast("int")
    )
    periods = with_following_min(
        versioned, "id", order, valid_to=col("changed_at")
    ).filter("entry IS NOT NULL")
    return periods.select(
        "id",
        col("version").cast("int"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        *_entry_field_paths(*ENTRY_COLUMNS),
    )


def write_scd2_history(
    equipment: DataFrame, updates: DataFrame, path: str
) -> DataFrame:
    """Overwrite the history table at ``path`` and return its contents."""
    table = VersionedTable(equipment.sparkSession, path, HISTORY_SCHEMA)
    table.replace(build_scd2_history(equipment, updates))
    return table.read()


class StoredRegister:
    """The current register, maintained by merging change data capture (CDC) updates into a table.

    Deletes are retained as tombstones, so the latest change takes precedence even when updates are replayed
    or applied out of order.
    """

    SCHEMA = "id bigint, type string, brand string, year int, update_id bigint, changed_at timestamp, removed boolean"

    def __init__(self, spark: SparkSession, path: str):
        select_latest_change = partial(
            last_per, keys=["id"], order=["changed_at", "update_id"]
        )
        self._table = MergeTable(spark, path, self.SCHEMA, select_latest_change)

    def start_from(self, equipment: DataFrame) -> None:
        """Initialize the table from ``equipment``; do nothing if it already exists."""
        cdc_defaults = {
            "update_id": lit(None),
            "changed_at": lit(None),
            "removed": lit(False),
        }
        self._table.merge(
            deduplicate_equipment(equipment)
            .withColumns(cdc_defaults)
            .to(self._table.schema),
            step=0,
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge one batch of inserts, updates and deletes."""
        self._table.merge(updates, (self._table.last_step() or 0) + 1)

    def apply_in_batches(self, updates: DataFrame, num_batches: int) -> None:
        """Merge a backlog in batches of roughly equal size, in ``update_id`` order."""
        percentiles = [
            batch_number / num_batches for batch_number in range(1, num_batches + 1)
        ]
        boundaries = (
            updates.agg(percentile_approx("update_id", percentiles)).first()[0] or []
        )
        update_id = col("update_id")
        for low, high in pairwise([None, *sorted(set(boundaries[:-1])), None]):
            is_above_low = lit(True) if low is None else update_id > low
            self.apply(
                updates.filter(
                    is_above_low if high is None else is_above_low & (update_id <= high)
                )
            )

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT removed").drop("removed")


def register_coverage_report(
    equipment: DataFrame, log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Classify every known machine as ``reporting``, ``silent`` (only in the register) or ``unregistered``."""
    row_marker = lit(1).cast("bigint")
    valid_messages = decode_valid_readings(messages).select(
        "message_id", "id", col("publish_time").alias("last_heard")
    )
    source_rows = union_all(
        [
            equipment.select("id", row_marker.alias("register_rows")),
            log.select(
                "id", row_marker.alias("log_rows"), col("loaded_at").alias("last_heard")
            ),
            valid_messages.distinct().select(
                "id", row_marker.alias("messages"), "last_heard"
            ),
        ]
    )
    counts = (
        count(name).alias(name) for name in ("register_rows", "log_rows", "messages")
    )
    status = (
        when(col("register_rows") == 0, "unregistered")
        .when(col("log_rows") + col("messages") == 0, "silent")
        .otherwise("reporting")
    )
    machines = (
        source_rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*counts, F.max("last_heard").alias("last_heard"))
    )
    return machines.withColumn("status", status)
