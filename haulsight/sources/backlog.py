"""Replay stored messages through a stream in publish-time order."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from haulsight.session import BACKLOG_BATCH_BYTES, BACKLOG_BYTES_PER_CORE
from haulsight.sources.folders import Folder
from haulsight.sources.inputs import SCHEMAS, read_input
from haulsight.sources.messages import file_stream
from haulsight.sources.tables import MAX_OPEN_FILES, AppendTable, LoadName

_WAITING, _RELEASED = "waiting", "released"


class Replay(ABC):
    """A source that replays stored messages to a stream one micro-batch at a time."""

    @abstractmethod
    def deliveries(self, folder: str) -> Iterator[DataFrame]:
        """Yield the stream after each micro-batch is released. An interrupted replay resumes from ``folder``."""


class MicroBatchQueue:
    """A file-backed queue that stages rows by ``portion`` and moves them in order to a stream's source directory."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._table = AppendTable(
            spark, folder, f"{schema}, portion bigint", ["portion"]
        )

    def loads(self) -> list[str]:
        return [load for load in self._table.loads() if load != _RELEASED]

    def add(self, df: DataFrame, load: LoadName, portions: int | None = None) -> None:
        """Enqueue ``df``, skipping the shuffle if ``portions`` is small. ``portion`` must increase across loads."""
        if portions is not None and portions <= MAX_OPEN_FILES:
            self._table.append_unshuffled(df, load)
        else:
            self._table.append(df, load)

    def release(self) -> Iterator[str]:
        """Yield the source directory after each batch is released, and once up front if a prior run released any."""
        folder = self._table.folder
        released_dir = f"load={_RELEASED}"
        if self._table.has(_RELEASED):
            yield folder.path_of(released_dir)
        pending = (
            (partition, f"load={load}")
            for load in self.loads()
            for partition in folder.names("portion=", f"load={load}")
        )
        for partition, load in sorted(
            pending, key=lambda entry: int(entry[0].removeprefix("portion="))
        ):
            folder.rename(f"{load}/{partition}", f"{released_dir}/{partition}")
            yield folder.path_of(released_dir)


@dataclass(frozen=True)
class Backlog(Replay):
    """A replay source over a static Parquet table of messages, whose files and rows may be in any order.

    Reading a few files at a time would deliver messages out of order, and reading a very large table in one
    batch could lose hours of work to a single failure. A backlog that exceeds the cluster's memory budget is
    therefore first range-partitioned into micro-batches by publish time.
    """

    spark: SparkSession
    path: str
    min_portions: int = 1

    def deliveries(self, folder: str) -> Iterator[DataFrame]:
        default_batch_bytes = (
            BACKLOG_BYTES_PER_CORE.get(self.spark)
            * self.spark.sparkContext.defaultParallelism
        )
        required_batches = math.ceil(
            Folder(self.spark, self.path).size()
            / (BACKLOG_BATCH_BYTES.get(self.spark) or default_batch_bytes)
        )
        # Persist the batch count on the first run, because the checkpoint tracks messages only by source file.
        num_batches = int(
            Folder(self.spark, folder).write_once(
                "_portions", str(max(required_batches, self.min_portions))
            )
        )
        if num_batches <= 1:
            yield file_stream(self.spark, self.path)
            return

        queue = MicroBatchQueue(self.spark, folder, SCHEMAS["gps_messages"])
        if not queue.loads():
            queue.add(self._in_portions(num_batches), _WAITING)
        for released_dir in queue.release():
            yield file_stream(self.spark, released_dir)

    def _in_portions(self, portions: int) -> DataFrame:
        """Assign ``portion`` by publish-time quantile. Ties, such as redeliveries, stay in the same micro-batch."""
        messages = read_input(self.spark, "gps_messages", self.path).withColumn(
            "micros", unix_micros("publish_time")
        )
        if messages.isEmpty():
            return messages.withColumn("portion", lit(0))
        discretizer = QuantileDiscretizer(
            numBuckets=portions,
            relativeError=0.1 / portions,
            inputCol="micros",
            outputCol="bucket",
        )
        return (
            discretizer.fit(messages)
            .transform(messages)
            .withColumn("portion", col("bucket").cast("int"))
        )
