"""Streaming jobs that track each machine's movement between consecutive positions."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct, when

from haulsight.functions.times import add_seconds
from haulsight.operators import decode
from haulsight.operators.blocks import replicate_into_blocks, drop_block_replicas
from haulsight.operators.rows import union_all
from haulsight.operators.zones import ZoneIndex
from haulsight.sources.tables import AppendTable, VersionedTable
from haulsight.streaming.job import BatchwiseJob, TableLoader
from haulsight.streaming.memory import LatestReadingStore
from haulsight.thresholds import SPEED_LIMIT, THEFT_DROP_THRESHOLD


class _MonotonicStepStream(BatchwiseJob):
    """Base class for jobs that process the steps between messages that advance their machine's event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._newest = LatestReadingStore(spark, self.path("newest_readings"))

    @abstractmethod
    def _follow(self, steps: DataFrame, batch_id: int) -> None:
        """Process the steps of one micro-batch and write the results."""

    def process(self, decoded: DataFrame, batch_id: int) -> None:
        readings = self.cache(decode.readings(decoded))
        self.write_all(
            lambda: self._newest.remember(readings, batch_id),
            lambda: self._follow(
                self._newest.forward_steps(readings, batch_id), batch_id
            ),
        )


class SpeedingStream(_MonotonicStepStream):
    """Emit speeding alerts as messages arrive, without waiting for the daily load."""

    SCHEMA = "message_id bigint, id bigint, timestamp timestamp, lon double, lat double, speed double"

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPEED_LIMIT
    ):
        super().__init__(spark, folder)
        self.speeding = AppendTable(spark, self.path("speeding"), self.SCHEMA)
        self._threshold = threshold

    def _follow(self, steps: DataFrame, batch_id: int) -> None:
        self.speeding.append(steps.filter(col("speed") > self._threshold), batch_id)


class ZoneCrossingStream(_MonotonicStepStream):
    """Emit an event whenever a machine enters or exits a work zone."""

    SCHEMA = "message_id bigint, zone_id bigint, id bigint, timestamp timestamp, kind string, direction string"

    def __init__(self, spark: SparkSession, folder: str, load_zones: TableLoader):
        super().__init__(spark, folder)
        self.crossings = AppendTable(spark, self.path("crossings"), self.SCHEMA)
        self._zones = ZoneIndex(load_zones())

    def _follow(self, steps: DataFrame, batch_id: int) -> None:
        endpoints = (
            struct(
                col(f"{prefix}lon").alias("lon"),
                col(f"{prefix}lat").alias("lat"),
                lit(sign).alias("sign"),
            )
            for prefix, sign in (("", 1), ("previous_", -1))
        )
        points = steps.select(
            "message_id", "id", "timestamp", inline(array(*endpoints))
        )
        crossings = (
            self._zones.join(points)
            .groupBy("message_id", "zone_id", "id", "timestamp", "kind")
            .agg(F.sum("sign").alias("balance"))
            .filter("balance != 0")
            .withColumn(
                "direction", when(col("balance") > 0, "enter").otherwise("exit")
            )
        )
        self.crossings.append(crossings, batch_id)


class SpeedingAfterTheftStream(_MonotonicStepStream):
    """Match each fuel drop to the same machine's first speeding event in the following ``within_seconds``."""

    SCHEMA = (
        "theft_message_id bigint, id bigint, theft_at timestamp, fuel_diff double, "
        "speeding_message_id bigint, speeding_at timestamp, speed double"
    )

    def __init__(self, spark: SparkSession, folder: str, within_seconds: int = 1800):
        super().__init__(spark, folder)
        self.getaways = AppendTable(spark, self.path("getaways"), self.SCHEMA)
        self._unpaired = VersionedTable(
            spark,
            self.path("unpaired_thefts"),
            "message_id bigint, id bigint, timestamp timestamp, fuel_diff double",
        )
        self._within_seconds = within_seconds

    def _follow(self, steps: DataFrame, batch_id: int) -> None:
        is_theft = col("fuel_diff") < THEFT_DROP_THRESHOLD
        is_speeding = col("speed") > SPEED_LIMIT
        new_alerts = steps.filter(is_theft | is_speeding).select(
            *self._unpaired.schema.names, "speed"
        )
        alerts = union_all([new_alerts, self._unpaired.read(before=batch_id)])

        speeding_event = expr(
            "struct(timestamp AS speeding_at, message_id AS speeding_message_id, speed)"
        )
        lookahead = (
            Window.partitionBy("id", "block")
            .orderBy(desc("micros"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_next_speeding = replicate_into_blocks(
            alerts, look_ahead=self._within_seconds
        ).withColumn(
            "partner", F.min(when(is_speeding, speeding_event)).over(lookahead)
        )
        thefts = self.cache(
            drop_block_replicas(with_next_speeding).filter(is_theft).drop("speed")
        )

        deadline = add_seconds("timestamp", self._within_seconds)
        is_matched = (col("partner.speeding_at") <= deadline).eqNullSafe(True)
        matches = thefts.filter(is_matched).withColumnsRenamed(
            {"message_id": "theft_message_id", "timestamp": "theft_at"}
        )
        # An unmatched theft stays in state until a batch starts with its machine's event time at or past the deadline.
        watermarks = self._newest.recall(before=batch_id).select(
            "id", col("timestamp").alias("machine_clock")
        )
        is_expired = (col("machine_clock") >= deadline).eqNullSafe(True)
        self.write_all(
            lambda: self.getaways.append(matches.select("*", "partner.*"), batch_id),
            lambda: self._unpaired.replace(
                thefts.filter(~is_matched)
                .join(watermarks, "id", "left")
                .filter(~is_expired),
                batch_id,
            ),
        )
