"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gps_messages": "message_id bigint, publish_time timestamp, payload binary",
    "iot_log": (
        "log_id bigint, timestamp timestamp, id bigint, fuel_level double, location string, "
        "type string, brand string, year date, loaded_at timestamp"
    ),
    "equipment": "id bigint, type string, brand string, year int",
    "equipment_updates": (
        "update_id bigint, id bigint, changed_at timestamp, removed boolean, type string, brand string, year int"
    ),
    "theft_reviews": "review_id bigint, log_id bigint, reviewed_at timestamp, is_theft boolean",
    "work_zones": "zone_id bigint, site string, kind string, speed_limit double, boundary string",
    "road_surveys": "road_id bigint, site string, closed boolean, centre_line string",
}


def read_input(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the declared schema of ``table``."""
    schema = SCHEMAS[table]
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(field.split()[0] for field in schema.split(",")))
    )


@dataclass(frozen=True)
class InputTables:
    """A reader for input tables stored as ``<name>.parquet`` in one directory. Files are re-listed on every read."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return read_input(self.spark, table, self.path(table))

    def messages(self) -> DataFrame:
        return self._read("gps_messages")

    def log(self) -> DataFrame:
        return self._read("iot_log")

    def equipment(self) -> DataFrame:
        return self._read("equipment")

    def equipment_updates(self) -> DataFrame:
        return self._read("equipment_updates")

    def theft_reviews(self) -> DataFrame:
        return self._read("theft_reviews")

    def zones(self) -> DataFrame:
        return self._read("work_zones")

    def road_surveys(self) -> DataFrame:
        return self._read("road_surveys")
