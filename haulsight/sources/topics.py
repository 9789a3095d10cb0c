"""Kafka topic I/O, with a file-based equivalent for environments without a broker.

A record has a ``topic``, a ``key``, a ``value``, a ``timestamp`` and ``headers``, as in Spark's Kafka connector.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, shiftleft, struct

from haulsight.operators.sequence import with_running_sums
from haulsight.operators.slices import Slicing
from haulsight.session import materialize_if_large
from haulsight.sources.backlog import MicroBatchQueue, Replay
from haulsight.sources.folders import Folder
from haulsight.sources.messages import MESSAGE_COLUMNS
from haulsight.sources.tables import AppendTable

TOPIC = "equipment-gps"
RECORDS_PER_BATCH = 10_000_000

_RECORD_SCHEMA = (
    "topic string, key binary, value binary, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>, partition int, offset bigint"
)
_OFFSET_BITS = 48
_SOURCE_ID_HEADER = "log_id"
_END_OFFSET_FILE = "_end_offset"


@dataclass(frozen=True)
class Subscription:
    """The topic, starting offsets and maximum micro-batch size of a stream.

    ``starting`` applies to the first run only: ``earliest``, ``latest``, Kafka's offsets JSON, or a single offset
    for a file-based topic. ``options``, such as ``kafka.security.protocol``, are passed through to Spark's reader.
    """

    topic: str = TOPIC
    starting: str = "earliest"
    records_per_portion: int = RECORDS_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.records_per_portion < 1:
            raise ValueError("records_per_portion must be positive")

    def kafka_options(self, bootstrap_servers: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting,
            "maxOffsetsPerTrigger": str(self.records_per_portion),
            "includeHeaders": "true",
            **self.options,
        }


def to_kafka(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Convert messages to Kafka records keyed by their machine ``id`` column, with ``message_id`` in a header."""
    header = struct(
        lit(_SOURCE_ID_HEADER).alias("key"),
        expr("binary(string(message_id))").alias("value"),
    )
    return messages.select(
        lit(topic).alias("topic"),
        expr("binary(string(id))").alias("key"),
        col("payload").alias("value"),
        col("publish_time").alias("timestamp"),
        array(header).alias("headers"),
    )


def from_kafka(records: DataFrame, with_envelope: bool = False) -> DataFrame:
    """Convert records to messages, deriving IDs from partition and offset. A Kafka topic should use ``LogAppendTime``.

    ``with_envelope`` adds the record's ``topic``, its ``record_key`` and the ``log_id`` of its source row.
    """
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    columns = dict(zip(MESSAGE_COLUMNS, (message_id, col("timestamp"), col("value"))))
    if with_envelope:
        columns |= {
            "topic": col("topic"),
            "record_key": col("key").cast("string"),
            "log_id": expr(_source_id_sql()),
        }
    return records.select(*(column.alias(name) for name, column in columns.items()))


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, subscription: Subscription
) -> DataFrame:
    """Read a Kafka topic as a stream. Requires the ``spark-sql-kafka`` package on the classpath."""
    return (
        spark.readStream.format("kafka")
        .options(**subscription.kafka_options(bootstrap_servers))
        .load()
    )


def send_to_kafka(
    records: DataFrame, bootstrap_servers: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish each key's records in order. Kafka only preserves order per producer, so they are repartitioned by key.

    The broker assigns the timestamps. Delivery is at-least-once: a task retry may produce duplicates.
    """
    sorted_df = (
        records.repartition("key")
        .sortWithinPartitions("timestamp", expr(_source_id_sql()))
        .drop("timestamp")
    )
    sorted_df.write.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
    ).save()


def _source_id_sql() -> str:
    return f"try_cast(string(get(filter(headers, header -> header.key = '{_SOURCE_ID_HEADER}'), 0).value) AS bigint)"


class TopicFolder:
    """A file-based topic whose records are stored under ``<path>/<topic>`` with consecutive offsets."""

    def __init__(self, spark: SparkSession, path: str, topic: str = TOPIC):
        self._table = AppendTable(spark, f"{path}/{topic}", _RECORD_SCHEMA)

    def records(self) -> DataFrame:
        return self._table.read()

    def _last_load(self) -> int:
        return max(map(int, self._table.loads()), default=-1)

    def end_offset(self) -> int:
        """Return the next offset as recorded by the last publish, falling back to counting the records."""
        folder = self._table.folder
        offset_file = f"load={self._last_load()}/{_END_OFFSET_FILE}"
        return (
            int(folder.read_text(offset_file))
            if folder.exists(offset_file)
            else self.records().count()
        )

    def publish(self, records: DataFrame) -> None:
        """Append ``records`` atomically, assigning offsets in order of timestamp and source ID."""
        order_by = ("timestamp", "source_id")
        df = materialize_if_large(
            records.withColumns(
                {"partition": lit(0), "source_id": expr(_source_id_sql())}
            )
        )
        sliced_df = Slicing.plan(df, "partition", order_by).assign(df)
        ranked_df = with_running_sums(sliced_df, "partition", order_by, rank=lit(1))
        load = self._last_load() + 1
        observation = Observation()
        start = self.end_offset() if load else 0
        ranked_df = ranked_df.observe(observation, F.max("rank").alias("records"))
        self._table.append(
            ranked_df.withColumn("offset", col("rank") - 1 + start), load
        )
        self._table.folder.write_once(
            f"load={load}/{_END_OFFSET_FILE}",
            str(start + (observation.get["records"] or 0)),
        )


@dataclass(frozen=True)
class TopicBacklog(Replay):
    """Replay the unconsumed records of a :class:`TopicFolder` as messages; see :func:`from_kafka`."""

    spark: SparkSession
    path: str
    subscription: Subscription = field(default_factory=Subscription)
    with_envelope: bool = False

    def deliveries(self, folder: str) -> Iterator[DataFrame]:
        topic = TopicFolder(self.spark, self.path, self.subscription.topic)
        end = topic.end_offset()
        starting = self.subscription.starting
        requested_offset = int({"earliest": 0, "latest": end}.get(starting, starting))
        initial_offset = int(
            Folder(self.spark, folder).write_once(
                "_first_offset", str(requested_offset)
            )
        )

        # Loads are named by their end offset, and micro-batches (``portion``) by their start offset.
        queue = MicroBatchQueue(self.spark, folder, _RECORD_SCHEMA)
        start = max(map(int, queue.loads()), default=initial_offset)
        offset = col("offset")
        if start < end:
            batch_size = self.subscription.records_per_portion
            pending_df = topic.records().filter(offset.between(start, end - 1))
            batch_start = offset - (offset - start) % batch_size
            queue.add(
                pending_df.withColumn("portion", batch_start),
                end,
                portions=math.ceil((end - start) / batch_size),
            )
        for released_path in queue.release():
            reader = self.spark.readStream.schema(_RECORD_SCHEMA).options(
                **self.subscription.options
            )
            yield from_kafka(
                reader.parquet(released_path, recursiveFileLookup=True),
                self.with_envelope,
            )
