"""Small-file compaction for the log of a long-running stream."""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions.times import utc_day
from haulsight.plans.daily import LOAD_DAY
from haulsight.sources.backlog import Replay
from haulsight.sources.tables import AppendTable
from haulsight.streaming.enrichment import LogStream


class CompactedLog:
    """The log that a stream writes to ``path``, with earlier micro-batches compacted into daily partitions.

    A stream adds a folder of small files every minute, and a daily job would have to open them all.
    :meth:`compact` copies them to ``<path>_by_day`` as large files, partitioned by publish date and sorted by
    event time, so that a filter on either skips most of the log. It can run concurrently with the stream.
    Once a micro-batch has been compacted, this class never reads its original folder again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = AppendTable.existing(spark, path)
        self._days = AppendTable(
            spark,
            f"{self._batches.folder.path}_by_day",
            f"{self._batches.schema.toDDL()}, {LOAD_DAY} date",
            partition_by=[LOAD_DAY],
            sort_by=["timestamp"],
        )

    def compacted_through(self) -> int:
        """Return the ID of the last compacted micro-batch, or -1 if there is none."""
        return max(map(int, self._days.loads()), default=-1)

    def compact(self) -> None:
        """Atomically compact the micro-batches committed since the last compaction."""
        if batch_ids := self._batches_after(self.compacted_through()):
            self._days.append(self._dated(batch_ids), load=batch_ids[-1])

    def superseded_folders(self) -> list[str]:
        """List the original folders of compacted micro-batches, which an operator can delete."""
        last_compacted_id = self.compacted_through()
        compacted_ids = sorted(
            batch_id
            for batch_id in map(int, self._batches.loads())
            if batch_id <= last_compacted_id
        )
        return [
            self._batches.folder.path_of(f"load={batch_id}")
            for batch_id in compacted_ids
        ]

    def read(self) -> DataFrame:
        """Return every row of the log exactly once, compacted or not, with its ``load_day``."""
        compacted_loads = self._days.loads()
        uncompacted_ids = self._batches_after(
            max(map(int, compacted_loads), default=-1)
        )
        return self._days.read_loads(compacted_loads).unionByName(
            self._dated(uncompacted_ids)
        )

    def _batches_after(self, batch_id: int) -> list[int]:
        return list(takewhile(self._batches.has, count(batch_id + 1)))

    def _dated(self, batch_ids: list[int]) -> DataFrame:
        return self._batches.read_loads(batch_ids).withColumn(
            LOAD_DAY, utc_day("publish_time")
        )


def replay_and_compact(job: LogStream, replay: Replay) -> CompactedLog:
    """Replay messages batch by batch through one query, compacting its output while it processes the next batch."""
    log = CompactedLog(job.spark, job.iot_log.folder.path)
    deliveries = replay.deliveries(job.path("backlog"))
    if (stream := next(deliveries, None)) is None:
        return log
    query = job.start(stream, trigger_seconds=0)
    try:
        query.processAllAvailable()
        for _ in deliveries:
            log.compact()
            # Wait twice: the first call may return after a file listing that started before the new batch arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    log.compact()
    return log
