"""Streaming deduplication of readings."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.operators import decode
from haulsight.operators.rows import first_row_per_key
from haulsight.sources.tables import AppendTable
from haulsight.streaming.job import BatchwiseJob
from haulsight.streaming.memory import SeenKeyStore


class DeduplicationStream(BatchwiseJob):
    """Append only the first occurrence of each reading, however late the broker or tracker sends a duplicate.

    ``dropDuplicates`` would keep every reading ever seen in executor state. Instead, seen keys are stored in a
    table partitioned by event hour, and each micro-batch is checked only against the hours it contains.
    """

    _KEY = "id bigint, timestamp timestamp, lon double, lat double, fuel_level double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = AppendTable(spark, self.path("readings"), decode.READING_SCHEMA)
        self._seen = SeenKeyStore(
            spark, self.path("seen_readings"), self._KEY, "timestamp"
        )

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        deduped_df = self.cache(
            first_row_per_key(
                decode.readings(decoded_df),
                decode.READING_COLUMNS,
                decode.ARRIVAL_ORDER,
            )
        )
        self.readings.append(
            deduped_df.join(
                self._seen.exchange(deduped_df, batch_id),
                list(decode.READING_COLUMNS),
                "anti",
            ),
            batch_id,
        )
