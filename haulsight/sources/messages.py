"""Sources and sinks for raw messages: ``message_id``, ``publish_time`` and the binary ``payload``.

Messages are stored as Parquet or JSON Lines. In JSON Lines, the payload is stored as text if it is valid UTF-8
and as Base64 otherwise, so the files are both human-readable and lossless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    is_valid_utf8,
    timestamp_micros,
    unbase64,
    unix_micros,
    when,
)

from haulsight.functions.times import utc_day
from haulsight.sources.folders import Folder
from haulsight.sources.inputs import SCHEMAS
from haulsight.sources.tables import AppendTable

MESSAGE_COLUMNS = ("message_id", "publish_time", "payload")

_JSON_LINE_SCHEMA = (
    "message_id bigint, publish_micros bigint, payload string, payload_base64 string"
)


def _to_json_lines(messages: DataFrame) -> DataFrame:
    payload_text = col("payload").cast("string")
    return messages.select(
        "message_id",
        unix_micros("publish_time").alias("publish_micros"),
        when(is_valid_utf8(payload_text), payload_text).alias("payload"),
        when(~is_valid_utf8(payload_text), base64("payload")).alias("payload_base64"),
        utc_day("publish_time").alias("publish_day"),
    )


def _from_json_lines(json_df: DataFrame) -> DataFrame:
    payload = coalesce(col("payload").cast("binary"), unbase64("payload_base64"))
    return json_df.select(
        "message_id", timestamp_micros("publish_micros"), payload
    ).toDF(*MESSAGE_COLUMNS)


class MessageFiles:
    """Messages stored as UTF-8 JSON Lines, partitioned by load and publish day. Readable by :func:`file_stream`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark,
            path,
            f"{_JSON_LINE_SCHEMA}, publish_day date",
            ["publish_day"],
            "json",
        )

    def write(self, messages: DataFrame, load: str) -> None:
        """Append ``messages`` under the name ``load``. Idempotent: repeating a completed load is a no-op."""
        self._table.append(_to_json_lines(messages), load)

    def loads(self) -> list[str]:
        return self._table.loads()

    def read(self) -> DataFrame:
        return _from_json_lines(self._table.read())


def file_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over a directory of message files or a single file.

    Files are read oldest first, and jobs sort each micro-batch themselves. Rows available at a single trigger
    may therefore be in any order, but later files should contain later messages.
    """
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent, _, filename = path.rpartition("/")
        path = f"{parent or '.'}/{{{filename}}}"
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {})
    )
    reader = reader.option("recursiveFileLookup", "true")
    if file_format == "json":
        return _from_json_lines(reader.schema(_JSON_LINE_SCHEMA).json(path))
    return reader.schema(SCHEMAS["gps_messages"]).format(file_format).load(path)
