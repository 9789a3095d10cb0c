"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulsight.operators.decode import decode
from haulsight.session import run_concurrently
from haulsight.sources.backlog import Replay

TRIGGER_SECONDS = 60

# Jobs take a loader function because a DataFrame's file listing would be fixed for the lifetime of the stream.
TableLoader = Callable[[], DataFrame]


class StreamJob(ABC):
    """A streaming query over raw messages that stores its checkpoint and tables under ``folder``.

    Spark may retry a micro-batch after a failure. Writes are idempotent: each is keyed by batch ID and skipped
    if it already exists, so a job can be stopped at any time without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @abstractmethod
    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the query and its sink, without setting a trigger or checkpoint location."""

    def start(
        self, messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, resuming from the checkpoint if there is one."""
        return self._start(messages, processingTime=f"{trigger_seconds} seconds")

    def drain(self, messages: DataFrame | Replay) -> None:
        """Start or resume the query, process all currently available messages, and stop."""
        streams = (
            messages.deliveries(self.path("backlog"))
            if isinstance(messages, Replay)
            else [messages]
        )
        for stream in streams:
            self._start(stream, availableNow=True).awaitTermination()

    def _start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        return (
            self._writer(messages)
            .trigger(**trigger)
            .option("checkpointLocation", self.path("checkpoint"))
            .start()
        )


class BatchwiseJob(StreamJob):
    """A ``foreachBatch`` job that applies batch operators to each micro-batch and can write to multiple tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cached: list[DataFrame] = []

    @abstractmethod
    def process(self, decoded: DataFrame, batch_id: int) -> None:
        """Process the decoded messages of one micro-batch."""

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` until the micro-batch ends. Lineage is kept so lost partitions can be recomputed."""
        self._cached.append(df.persist())
        df.count()
        # Return a new DataFrame, because ``df`` may have been planned before it was cached.
        return df.select("*")

    def write_all(self, *writes: Callable[[], None]) -> None:
        """Run writes concurrently. Each may depend only on this micro-batch and on data stored by earlier ones."""
        run_concurrently(self.spark, *writes)

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self._handle)

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        try:
            self.process(decode(messages), batch_id)
        finally:
            while self._cached:
                self._cached.pop().unpersist()
