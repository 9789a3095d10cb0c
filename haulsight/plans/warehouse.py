"""Register the log and its alert tables in the catalog so that any SQL client can query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from haulsight.functions.times import utc_day
from haulsight.operators.rows import union_all
from haulsight.plans.fuel_theft import FUEL_THEFT_SCHEMA
from haulsight.plans.speeding import SPEEDING_SCHEMA
from haulsight.plans.steps import log_steps
from haulsight.session import materialize, run_concurrently
from haulsight.sources.inputs import SCHEMAS
from haulsight.sources.tables import VersionedTable
from haulsight.sources.views import create_database, quote_qualified_name
from haulsight.thresholds import SPEED_LIMIT, THEFT_DROP_THRESHOLD

_SCHEMAS = {
    "iot_log": SCHEMAS["iot_log"],
    "fuel_theft": FUEL_THEFT_SCHEMA,
    "speeding": SPEEDING_SCHEMA,
}


class Warehouse:
    """The ``iot_log``, ``fuel_theft`` and ``speeding`` tables, stored in ``folder`` and registered in ``database``.

    The constructor creates missing tables and registers existing ones, so a new session can query them immediately.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str):
        self._spark = spark
        self._tables = {
            name: VersionedTable(spark, f"{folder}/{name}", schema)
            for name, schema in _SCHEMAS.items()
        }
        create_database(spark, database, folder)
        for name, table in self._tables.items():
            table.name_as(f"{database}.{name}")

    def refresh(
        self,
        log: DataFrame,
        theft_threshold: float = THEFT_DROP_THRESHOLD,
        speed_limit: float = SPEED_LIMIT,
    ) -> None:
        """Replace the log and rebuild both alert tables in one pass. Each table switches versions atomically."""
        is_theft = col("fuel_diff") < theft_threshold
        is_speeding = col("speed") > speed_limit

        def write_alerts() -> None:
            steps = log_steps(
                log.select("log_id", "id", "timestamp", "location", "fuel_level")
            )
            alerts = materialize(steps.filter(is_theft | is_speeding))
            self._tables["fuel_theft"].replace(alerts.filter(is_theft))
            self._tables["speeding"].replace(alerts.filter(is_speeding))

        run_concurrently(
            self._spark, lambda: self._tables["iot_log"].replace(log), write_alerts
        )


def daily_table_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, machine count and ``log_id`` range per table and day, reading through the catalog."""
    columns = ("id", "log_id", utc_day("timestamp").alias("day"))
    tables = {
        name: spark.table(quote_qualified_name(f"{database}.{name}"))
        for name in _SCHEMAS
    }
    tagged_tables = (
        df.select(lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )
    return (
        union_all(tagged_tables)
        .groupBy("table_name", "day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("machines"),
            F.min("log_id").alias("min_log_id"),
            F.max("log_id").alias("max_log_id"),
        )
    )
