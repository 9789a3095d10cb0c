"""End-to-end pipeline that writes the log, theft alert and quarantine tables from one message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulsight.operators import decode
from haulsight.plans import speeding
from haulsight.plans.register import enrich
from haulsight.sources.backlog import Replay
from haulsight.streaming.enrichment import REFRESH_SECONDS, LogStream, to_batch_log
from haulsight.streaming.fuel import FuelTheftStream
from haulsight.streaming.job import BatchwiseJob, TableLoader
from haulsight.thresholds import SPEED_LIMIT, THEFT_DROP_THRESHOLD


class TelemetryStream(BatchwiseJob):
    """Write ``iot_log``, ``fuel_theft`` and ``quarantine``, reading and decoding the messages only once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_equipment: TableLoader,
        refresh_seconds: float = REFRESH_SECONDS,
        threshold: float = THEFT_DROP_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._log = LogStream(spark, folder, load_equipment, refresh_seconds)
        self._theft = FuelTheftStream(spark, folder, threshold)
        self.iot_log, self.quarantine, self.fuel_theft = (
            self._log.iot_log,
            self._log.quarantine,
            self._theft.fuel_theft,
        )

    def warm_start(self, log: DataFrame) -> None:
        """Initialize the fuel level state from an existing log; see :meth:`FuelTheftStream.warm_start`."""
        self._theft.warm_start(log)

    def process(self, decoded: DataFrame, batch_id: int) -> None:
        decoded = self.cache(decoded)
        self.write_all(
            lambda: self._log.store(decoded, batch_id),
            lambda: self._theft.watch(decode.readings(decoded), batch_id),
        )


def run_end_to_end(
    spark: SparkSession,
    messages: DataFrame | Replay,
    load_equipment: TableLoader,
    folder: str,
    speed_limit: float = SPEED_LIMIT,
) -> DataFrame:
    """Drain the stream into ``folder``, rebuild the speeding table from its log, and return all alerts.

    ``value`` is the fuel change for a ``fuel_theft`` alert and the speed for a ``speeding`` alert.
    """
    stream = TelemetryStream(spark, folder, load_equipment)
    stream.drain(messages)
    speeding_alerts = speeding.backfill(
        to_batch_log(stream.iot_log.read()), stream.path("speeding"), speed_limit
    )

    columns = ("kind", "message_id", "id", "timestamp", "value")
    thefts = stream.fuel_theft.read().select(
        lit("fuel_theft"), "message_id", "id", "timestamp", "fuel_diff"
    )
    alerts = thefts.union(
        speeding_alerts.select(lit("speeding"), "log_id", "id", "timestamp", "speed")
    ).toDF(*columns)
    return enrich(alerts, load_equipment()).select(
        "kind", "message_id", "id", "timestamp", "type", "value"
    )
