"""Table-backed stores that persist streaming state across micro-batches.

Spark's built-in keyed state (``applyInPandasWithState``, ``transformWithState``) sends all rows of a key through
one Python worker, which becomes a bottleneck when a single tracker sends a third of the messages. The state is
small, so it is stored in tables instead and prepended to each micro-batch, which the sliced window operators
then process across all executors. A batch reads only state written by earlier batches, so it is safe to retry.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from haulsight.functions.times import HOUR, period_index
from haulsight.operators.decode import ARRIVAL_ORDER, READING_SCHEMA
from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.rows import last_per, union_all
from haulsight.operators.sequence import with_preceding_max, with_previous
from haulsight.operators.slices import Slicing
from haulsight.plans.steps import with_step_measures
from haulsight.session import is_estimated_small, materialize
from haulsight.sources.tables import MergeTable, PeriodTable


class _MachineStateStore(ABC):
    """A state store that holds one message per machine, with no TTL."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = MergeTable(spark, path, f"{schema}, batch bigint", self._pick)

    @abstractmethod
    def _pick(self, df: DataFrame) -> DataFrame:
        """Select the row to retain for each machine."""

    def _numbered(self, readings: DataFrame, batch_id: int) -> DataFrame:
        return readings.withColumn("batch", lit(batch_id).cast("bigint"))

    def is_blank(self) -> bool:
        return self._table.is_blank()

    def remember(self, readings: DataFrame, batch_id: int) -> None:
        self._table.merge(self._numbered(readings, batch_id), batch_id)

    def recall(self, before: int) -> DataFrame:
        """Return the state written by batches with an ID less than ``before``."""
        return self._table.read(before)

    def _behind_remembered(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Union ``readings`` with the prior state. Large state is first filtered to the machines in ``readings``."""

        def filter_to_batch_machines(df: DataFrame) -> DataFrame:
            return df.join(
                broadcast_if_small(readings.select("id").distinct()), "id", "semi"
            )

        state = self._table.read(batch_id)
        if not is_estimated_small(state):
            state = materialize(self._table.read(batch_id, filter_to_batch_machines))
        return union_all([self._numbered(readings, batch_id), state])


class LastFuelLevelStore(_MachineStateStore):
    """Store each machine's last message by ``order``, including its fuel level."""

    _SCHEMA = "id bigint, publish_time timestamp, message_id bigint, timestamp timestamp, fuel_level double"

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str] = ARRIVAL_ORDER
    ):
        self._order = ("batch", *order)
        super().__init__(spark, path, self._SCHEMA)

    def _pick(self, df: DataFrame) -> DataFrame:
        return last_per(df, ["id"], self._order)

    def with_previous(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages and add ``previous_`` columns from the machine's preceding message, across batches."""
        lag_columns = ("batch", *ARRIVAL_ORDER, "timestamp", "fuel_level")
        combined = self._behind_remembered(readings, batch_id)
        steps = with_previous(
            combined, "id", self._order, lag_columns, first_by="fuel_level"
        )
        is_redelivery = " AND ".join(
            f"{name} <=> previous_{name}" for name in ARRIVAL_ORDER
        )
        return steps.where(f"batch = {batch_id} AND NOT ({is_redelivery})")


class LatestReadingStore(_MachineStateStore):
    """Store each machine's latest reading, ignoring future-dated ones and breaking ties by earliest arrival."""

    _ORDER = ("batch", *ARRIVAL_ORDER)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, READING_SCHEMA)

    @staticmethod
    def _rank(*value_columns: str) -> Column:
        tiebreaker = (
            "struct(~batch, ~unix_micros(publish_time), ~message_id) AS earliness"
        )
        return expr(f"struct(timestamp, {tiebreaker}, {', '.join(value_columns)})")

    def _numbered(self, readings: DataFrame, batch_id: int) -> DataFrame:
        return super()._numbered(readings.where("timestamp <= publish_time"), batch_id)

    def _pick(self, df: DataFrame) -> DataFrame:
        latest = F.max(self._rank(*self._ORDER, "lon", "lat", "fuel_level"))
        return df.groupBy("id").agg(latest.alias("newest")).select("id", "newest.*")

    def forward_steps(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Return the steps between messages that advance their machine's event time.

        Late, duplicate and future-dated messages are skipped. Each step starts from the message that set the
        running maximum timestamp, so a single window finds both that message and the maximum.
        """
        combined = self._behind_remembered(readings, batch_id)
        slicing = Slicing.plan(combined, "id", self._ORDER)
        sliced = slicing.assign(
            combined.distinct() if slicing.has_crowded_position else combined
        )
        columns = ("lon", "lat", "fuel_level")
        with_max = with_preceding_max(
            sliced, "id", self._ORDER, newest=self._rank(*columns)
        )
        steps = with_max.withColumns(
            {
                f"previous_{name}": col(f"newest.{name}")
                for name in ("timestamp", *columns)
            }
        )
        return with_step_measures(
            steps.where("timestamp > previous_timestamp").drop("newest")
        )


class SeenKeyStore:
    """Store every key seen by the stream, partitioned by the hour of a timestamp shared by all duplicates of a row.

    Duplicates are detected however late they arrive, and a micro-batch reads only the hours that it contains.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._table = PeriodTable(spark, path, schema, lambda df: df.distinct())
        self._time = time_column

    def exchange(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store the keys of the cached micro-batch ``df`` and return distinct keys seen in earlier batches."""
        keys = df.withColumn("period", period_index(self._time, HOUR)).select(
            *self._table.schema.names
        )
        slots = self._table.slots_of(keys)
        self._table.add(keys, slots, batch_id)
        seen_keys = self._table.read(slots, before=batch_id)
        if not is_estimated_small(seen_keys):
            seen_keys = seen_keys.join(broadcast_if_small(keys), keys.columns, "semi")
        return seen_keys.drop("period").distinct()


class SeenMessageStore(SeenKeyStore):
    """Store all message IDs seen so far. A redelivery has the same publish time as the original message."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "message_id bigint", "publish_time")

    def first_deliveries(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's cached ``deliveries`` and deduplicate them over the lifetime of the stream."""
        return deliveries.distinct().join(
            self.exchange(deliveries, batch_id), "message_id", "anti"
        )
