"""Archive all stored data for machines that have been removed from the register."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from haulsight.operators.decode import decode
from haulsight.operators.joins import broadcast_if_small, lookup_join
from haulsight.operators.rows import last_per, union_all
from haulsight.session import materialize, run_concurrently
from haulsight.sources.inputs import SCHEMAS
from haulsight.sources.tables import AppendTable, VersionedTable, write_to_tables

ARCHIVED_TABLES = ("iot_log", "gps_messages", "theft_reviews")


def find_retired_machines(updates: DataFrame) -> DataFrame:
    """Return the ``id`` and ``retired_at`` of each machine whose latest change is a delete."""
    latest_updates = last_per(
        updates.select("id", "changed_at", "update_id", "removed"),
        ["id"],
        ["changed_at", "update_id"],
    )
    return latest_updates.filter("removed").selectExpr("id", "changed_at AS retired_at")


class RetirementArchive:
    """Manage the ``live`` and ``archive`` tables for the log, raw messages and reviews.

    Run ``n`` first persists its list of retired machines. It then splits version ``n`` of each live table into
    archive load ``n`` and live version ``n + 1``. Every write depends only on persisted state, so an interrupted
    run can be resumed, and a review is archived with its reading regardless of which table is processed first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.live = {
            name: VersionedTable(spark, f"{folder}/{name}", SCHEMAS[name])
            for name in ARCHIVED_TABLES
        }
        self.archive = {
            name: AppendTable(spark, f"{folder}/{name}_archive", SCHEMAS[name])
            for name in ARCHIVED_TABLES
        }
        self._retired = AppendTable(
            spark, f"{folder}/retired", "id bigint, retired_at timestamp"
        )
        self._reviewed: dict[tuple, DataFrame] = {}

    def start_from(
        self, log: DataFrame, messages: DataFrame, reviews: DataFrame
    ) -> None:
        """Initialize the live tables, leaving already initialized tables unchanged."""
        write_tasks = (
            partial(self.live[name].replace, df, 0)
            for name, df in zip(ARCHIVED_TABLES, (log, messages, reviews))
        )
        run_concurrently(self._spark, *write_tasks)

    def run(self, updates: DataFrame) -> None:
        """Resume any interrupted run from its saved machine list, then archive the machines retired in ``updates``."""
        if any(table.version() is None for table in self.live.values()):
            raise ValueError("the live tables must be filled first")
        run_id = len(self._retired.loads())
        if run_id:
            self._divide(run_id - 1)
        self._retired.append(find_retired_machines(updates), run_id)
        self._divide(run_id)

    def account(self) -> DataFrame:
        """Count live and archived rows per table and machine. Rows with no matching machine have a null ``id``."""
        reviewed_machines = self._reviewed_machines()
        tagged_dfs = (
            self._with_machine(name, table.read(), reviewed_machines).select(
                lit(name).alias("table_name"),
                col("machine").alias("id"),
                lit(is_live).alias("is_live"),
            )
            for name in ARCHIVED_TABLES
            for table, is_live in ((self.live[name], True), (self.archive[name], False))
        )
        counts = (
            union_all(tagged_dfs)
            .groupBy("table_name", "id")
            .agg(
                count_if("is_live").alias("live_rows"),
                count_if(~col("is_live")).alias("archived_rows"),
            )
        )
        num_runs = len(self._retired.loads())
        retired = self._retired.read_loads([num_runs - 1] if num_runs else [])
        return counts.join(retired, "id", "left").select(
            "table_name", "id", "retired_at", "live_rows", "archived_rows"
        )

    def _whole_log(self) -> DataFrame:
        return self.live["iot_log"].read().unionByName(self.archive["iot_log"].read())

    def _versions(self) -> tuple:
        return tuple(table.version() for table in self.live.values())

    def _reviewed_machines(self) -> DataFrame:
        """Map each reviewed ``log_id`` to its ``machine``. The result is cached until a live table changes."""
        versions = self._versions()
        if versions not in self._reviewed:
            reviews = union_all(
                tables["theft_reviews"].read() for tables in (self.live, self.archive)
            )
            readings = self._whole_log().join(
                broadcast_if_small(reviews.select("log_id").distinct()),
                "log_id",
                "semi",
            )
            self._reviewed = {
                versions: materialize(
                    readings.selectExpr("log_id", "id AS machine").distinct()
                )
            }
        return self._reviewed[versions]

    def _divide(self, run_id: int) -> None:
        pending_tables = [
            name for name in ARCHIVED_TABLES if self.live[name].version() == run_id
        ]
        if not pending_tables:
            return
        retired = self._retired.read_loads([run_id]).withColumnRenamed("id", "machine")
        reviewed_machines = self._reviewed_machines()
        is_retired = col("retired_at").isNotNull()

        def archive_retired_rows(name: str) -> None:
            joined = lookup_join(
                self._with_machine(name, self.live[name].read(), reviewed_machines),
                retired,
                ["machine"],
            )
            write_to_tables(
                joined,
                self.archive[name].share(is_retired, run_id),
                self.live[name].share(~is_retired, run_id + 1),
            )

        run_concurrently(
            self._spark,
            *(partial(archive_retired_rows, name) for name in pending_tables),
        )
        # Archiving doesn't change which machine a reading belongs to, so the cached lookup is still valid.
        self._reviewed = {self._versions(): reviewed_machines}

    @staticmethod
    def _with_machine(
        table_name: str, df: DataFrame, reviewed_machines: DataFrame
    ) -> DataFrame:
        """Add ``machine`` from the row's ``id``, its valid payload or the reviewed reading, depending on the table."""
        if table_name == "iot_log":
            return df.withColumn("machine", col("id"))
        if table_name == "gps_messages":
            decoded = decode(df.withColumn("raw", col("payload")))
            return decoded.selectExpr(
                "message_id",
                "publish_time",
                "raw AS payload",
                "if(valid, id, NULL) AS machine",
            )
        return lookup_join(df, reviewed_machines, ["log_id"])
