"""Streams that monitor each machine's fuel level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulsight.functions.fuel import arrival_fuel_diff
from haulsight.functions.geo import wkt_point
from haulsight.functions.numbers import is_finite
from haulsight.functions.times import add_seconds
from haulsight.operators import decode
from haulsight.operators.rows import max_timestamp_literal
from haulsight.plans.steps import stamped
from haulsight.sources.tables import AppendTable, VersionedTable, write_to_tables
from haulsight.streaming.job import BatchwiseJob
from haulsight.streaming.memory import LastFuelLevelStore, SeenMessageStore
from haulsight.thresholds import THEFT_DROP_THRESHOLD

_BEFORE_FIRST_BATCH = -1


class FuelTheftStream(BatchwiseJob):
    """Alert immediately on fuel drops beyond ``threshold``, comparing each machine's messages in arrival order."""

    SCHEMA = (
        "message_id bigint, id bigint, timestamp timestamp, lon double, lat double, location string, "
        "fuel_level double, fuel_diff double, from_log boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = THEFT_DROP_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.fuel_theft = AppendTable(spark, self.path("fuel_theft"), self.SCHEMA)
        self._last = LastFuelLevelStore(spark, self.path("last_levels"))
        self._threshold = threshold

    def warm_start(self, log: DataFrame) -> None:
        """Seed the state with each machine's last loaded fuel level, so that its first message can raise an alert.

        This is a no-op once the stream has run.
        """
        if self._last.is_blank():
            levels = stamped(log).filter(is_finite("fuel_level"))
            messages = levels.withColumnsRenamed(
                {"loaded_at": "publish_time", "log_id": "message_id"}
            )
            self._last.remember(messages, _BEFORE_FIRST_BATCH)

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        self.watch(self.cache(decode.readings(decoded_df)), batch_id)

    def watch(self, readings: DataFrame, batch_id: int) -> None:
        """Write the alerts for a micro-batch's cached readings and update each machine's last fuel level."""
        self.write_all(
            lambda: self._last.remember(readings, batch_id),
            lambda: self.fuel_theft.append(self._alerts(readings, batch_id), batch_id),
        )

    def _alerts(self, readings: DataFrame, batch_id: int) -> DataFrame:
        changes = self._last.with_previous(readings, batch_id).withColumn(
            "fuel_diff", arrival_fuel_diff()
        )
        return changes.filter(col("fuel_diff") < self._threshold).withColumns(
            {
                "location": wkt_point("lon", "lat"),
                "from_log": col("previous_batch") == _BEFORE_FIRST_BATCH,
            }
        )


class FuelChangeStream(BatchwiseJob):
    """Record the fuel level change of every message, tagged with the deployment's ``run`` number."""

    SCHEMA = "message_id bigint, run int, id bigint, timestamp timestamp, fuel_level double, fuel_diff double"

    def __init__(self, spark: SparkSession, folder: str, run: int = 1):
        super().__init__(spark, folder)
        self.fuel_changes = AppendTable(spark, self.path("fuel_changes"), self.SCHEMA)
        self._last = LastFuelLevelStore(spark, self.path("last_levels"))
        self._run = run

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        readings = self.cache(decode.readings(decoded_df).drop("lon", "lat"))
        new_columns = {"run": lit(self._run), "fuel_diff": arrival_fuel_diff()}
        self.write_all(
            lambda: self._last.remember(readings, batch_id),
            lambda: self.fuel_changes.append(
                self._last.with_previous(readings, batch_id).withColumns(new_columns),
                batch_id,
            ),
        )


class TopicTheftStream(BatchwiseJob):
    """Consume a topic, writing every reading with its fuel level change, and drops beyond ``threshold`` as alerts.

    Expects messages with envelope columns (:func:`haulsight.sources.topics.from_kafka`). Each is compared with
    the machine's previous message in offset order, so the micro-batch size affects only the ``portion`` column.
    """

    SCHEMA = (
        "log_id bigint, topic string, record_key string, publish_time timestamp, portion int, id bigint, "
        "timestamp timestamp, lon double, lat double, fuel_level double, fuel_diff double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = THEFT_DROP_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.readings = AppendTable(spark, self.path("readings"), self.SCHEMA)
        self.fuel_theft = AppendTable(spark, self.path("fuel_theft"), self.SCHEMA)
        self._last = LastFuelLevelStore(
            spark, self.path("last_levels"), order=["message_id"]
        )
        self._threshold = threshold

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        readings = self.cache(decode.readings(decoded_df))

        def write_outputs() -> None:
            new_columns = {
                "portion": lit(batch_id + 1),
                "fuel_diff": arrival_fuel_diff(),
            }
            write_to_tables(
                self._last.with_previous(readings, batch_id).withColumns(new_columns),
                self.readings.share(lit(True), batch_id),
                self.fuel_theft.share(col("fuel_diff") < self._threshold, batch_id),
            )

        self.write_all(lambda: self._last.remember(readings, batch_id), write_outputs)


class OrderedFuelTheftStream(BatchwiseJob):
    """Detect fuel theft in event-time order, buffering each reading until its allowed lateness has elapsed.

    Messages published more than ``wait_seconds`` after their event time, or with a future event time, go to the
    ``untimely`` table. Buffered readings are retained when the stream stops; :meth:`flush` processes them.
    """

    SCHEMA = "message_id bigint, id bigint, timestamp timestamp, fuel_level double, fuel_diff double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = THEFT_DROP_THRESHOLD,
        wait_seconds: int = 600,
    ):
        super().__init__(spark, folder)
        self.fuel_theft = AppendTable(spark, self.path("fuel_theft"), self.SCHEMA)
        self.untimely = AppendTable(spark, self.path("untimely"), decode.READING_SCHEMA)
        self._seen = SeenMessageStore(spark, self.path("seen_messages"))
        self._waiting = VersionedTable(
            spark, self.path("waiting"), decode.READING_SCHEMA
        )
        self._last = LastFuelLevelStore(
            spark, self.path("last_judged"), ("timestamp", *decode.ARRIVAL_ORDER)
        )
        self._threshold = threshold
        self._wait_seconds = wait_seconds

    def process(self, decoded_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use even step numbers; odd ones are reserved for a flush after any batch.
        step = 2 * batch_id
        readings = self.cache(decode.readings(decoded_df))
        deadline = add_seconds("timestamp", self._wait_seconds)
        is_on_time = col("publish_time").between(col("timestamp"), deadline)
        untimely_df = readings.filter(~is_on_time)
        buffered_df = self._waiting.read(before=step).unionByName(
            readings.filter(is_on_time)
        )
        is_ready = (
            deadline < max_timestamp_literal(readings, "publish_time")
        ).eqNullSafe(True)
        self.write_all(
            lambda: self.untimely.append(
                self._seen.first_deliveries(untimely_df, batch_id), batch_id
            ),
            lambda: self._judge(buffered_df.filter(is_ready), step),
            lambda: self._waiting.replace(buffered_df.filter(~is_ready), step),
        )

    def flush(self) -> None:
        """Process all buffered readings. Call this once the input is drained and no more data will arrive."""
        step = self._waiting.version()
        if step is not None and step % 2 == 0:
            buffered_df = self._waiting.read()
            self._judge(buffered_df, step + 1)
            self._waiting.replace(buffered_df.limit(0), step + 1)

    def _judge(self, readings: DataFrame, step: int) -> None:
        def build_alerts() -> DataFrame:
            fuel_diff = col("fuel_level") - col("previous_fuel_level")
            changes = self._last.with_previous(readings, step).withColumn(
                "fuel_diff", fuel_diff
            )
            return changes.filter(col("fuel_diff") < self._threshold)

        self.write_all(
            lambda: self._last.remember(readings, step),
            lambda: self.fuel_theft.append(build_alerts(), step),
        )
