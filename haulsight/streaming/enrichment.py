"""Streams that enrich readings from the equipment register and append them to the log."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from haulsight.functions.geo import wkt_point
from haulsight.functions.times import period_start
from haulsight.operators import decode
from haulsight.operators.joins import fits_broadcast, lookup_join
from haulsight.plans import register
from haulsight.session import materialize
from haulsight.sources.tables import AppendTable
from haulsight.streaming.job import BatchwiseJob, TableLoader

REFRESH_SECONDS = 3600

STREAM_LOG_SCHEMA = (
    "message_id bigint, id bigint, timestamp timestamp, fuel_level double, lon double, lat double, "
    "location string, type string, brand string, year date, publish_time timestamp"
)


def to_batch_log(stream_log: DataFrame) -> DataFrame:
    """Rename a streaming log's columns to those the batch jobs expect. Redelivered messages in it raise no alerts."""
    return stream_log.withColumnsRenamed(
        {"message_id": "log_id", "publish_time": "loaded_at"}
    )


class EquipmentSnapshot:
    """A snapshot of the equipment register that is reloaded once it is older than ``refresh_seconds``.

    A plain stream-static join never sees files added after the stream started, so ``load_equipment`` is
    called on every refresh. The first load is eager, so the job fails fast if the register can't be read.
    """

    def __init__(
        self, load_equipment: TableLoader, refresh_seconds: float = REFRESH_SECONDS
    ):
        self._load_equipment = load_equipment
        self._refresh_seconds = refresh_seconds
        self._refresh()

    def _refresh(self) -> None:
        self._entries = materialize(register.enrichment_entries(self._load_equipment()))
        self._small = fits_broadcast(self._entries)
        self._taken_at = time.monotonic()

    def enrich(self, readings: DataFrame) -> DataFrame:
        if time.monotonic() - self._taken_at >= self._refresh_seconds:
            self._refresh()
        return lookup_join(readings, self._entries, ["id"], small=self._small)


class LogStream(BatchwiseJob):
    """Enrich and append valid messages, including redeliveries, to ``iot_log``; send invalid ones to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_equipment: TableLoader,
        refresh_seconds: float = REFRESH_SECONDS,
    ):
        super().__init__(spark, folder)
        self._register = EquipmentSnapshot(load_equipment, refresh_seconds)
        self.iot_log = AppendTable(spark, self.path("iot_log"), STREAM_LOG_SCHEMA)
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), decode.REJECTION_SCHEMA
        )

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        self.store(self.cache(decoded_df), batch_id)

    def store(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's cached messages to ``iot_log`` and ``quarantine``."""
        readings = decode.readings(decoded_df).withColumn(
            "location", wkt_point("lon", "lat")
        )
        self.write_all(
            lambda: self.iot_log.append(self._register.enrich(readings), batch_id),
            lambda: self.quarantine.append(
                decode.select_rejected_messages(decoded_df), batch_id
            ),
        )


class SnapshotLogStream(BatchwiseJob):
    """Enrich each reading from the register as of the start of the refresh interval containing its publish time.

    The result is independent of processing time, so a replay writes the same rows as the live stream did, even
    when one micro-batch spans many refresh intervals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_equipment: TableLoader,
        load_updates: TableLoader,
        refresh_seconds: int = REFRESH_SECONDS,
    ):
        super().__init__(spark, folder)
        self._load_changes = lambda: materialize(
            register.changes(load_equipment(), load_updates())
        )
        self._refresh_seconds = refresh_seconds
        self._changes: DataFrame | None = None
        self._read_for: int | None = None
        self.iot_log = AppendTable(
            spark, self.path("iot_log"), f"{STREAM_LOG_SCHEMA}, snapshot_at timestamp"
        )

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        readings = self.cache(decode.readings(decoded_df)).withColumns(
            {
                "snapshot_at": period_start("publish_time", self._refresh_seconds),
                "location": wkt_point("lon", "lat"),
            }
        )
        join_keys = ["id", "snapshot_at"]
        keys_df = self.cache(readings.select(*join_keys).distinct())
        latest_snapshot_micros = keys_df.agg(unix_micros(F.max("snapshot_at"))).first()[
            0
        ]
        if self._changes is None or latest_snapshot_micros != self._read_for:
            self._changes, self._read_for = self._load_changes(), latest_snapshot_micros
        lookup_df = self.cache(
            register.join_entries_as_of(keys_df, "snapshot_at", self._changes)
        )
        self.iot_log.append(lookup_join(readings, lookup_df, join_keys), batch_id)
