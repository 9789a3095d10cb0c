"""Batch jobs that validate, profile, publish and replay raw messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    explode,
    expr,
    from_json,
)

from haulsight.functions import payload
from haulsight.functions.geo import located, wkt_point
from haulsight.functions.numbers import is_finite
from haulsight.functions.times import utc_day, format_utc_timestamp
from haulsight.operators import decode
from haulsight.operators.rows import ensure_parallelism
from haulsight.plans.steps import stamped
from haulsight.sources.messages import MESSAGE_COLUMNS, MessageFiles
from haulsight.sources.tables import AppendTable


class Quarantine:
    """A dead-letter table with one row per rejected message, including its rejection reason and raw payload."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, f"{decode.REJECTION_SCHEMA}, deliveries bigint"
        )

    def add(self, decoded: DataFrame) -> None:
        """Append the invalid messages in ``decoded``, skipping any that are already quarantined."""
        rejected = decode.select_rejected_messages(decoded)
        messages = rejected.groupBy(*rejected.columns).agg(
            count("*").alias("deliveries")
        )
        self._table.append(
            messages.join(self.read(), "message_id", "anti"), len(self._table.loads())
        )

    def read(self) -> DataFrame:
        return self._table.read()


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Report the observed top-level payload fields by JSON type, with when each was first and last seen.

    Most payloads differ only in their digits, so messages are grouped by layout and each layout is parsed once.
    """
    layouts = (
        ensure_parallelism(messages)
        .select(
            "message_id", "publish_time", payload.layout(col("payload")).alias("layout")
        )
        .distinct()
        .groupBy("layout")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    # Reverse both arrays so that array_position finds a duplicate key's last occurrence, which takes precedence.
    parsed = payload.with_parsed_payload(
        layouts, col("layout"), payload.ALL_TOKENS_SCHEMA
    ).withColumns(
        {
            "names": expr(
                "reverse(json_object_keys(if(object IS NULL, NULL, layout)))"
            ),
            "types": expr(
                f"reverse(transform(map_values(object), token -> {payload.json_type('token')}))"
            ),
        }
    )
    field = col("member")
    return (
        parsed.withColumn("member", explode(array_distinct("names")))
        .groupBy(
            field,
            element_at("types", array_position("names", field).cast("int")).alias(
                "json_type"
            ),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", field.isin(*payload.PAYLOAD_FIELDS))
    )


def log_to_messages(log: DataFrame) -> DataFrame:
    """Encode the log's complete readings as tracker messages, keeping the machine ``id``.

    ``log_id`` becomes the message ID and ``loaded_at`` becomes the publish time.
    """
    readings = located(stamped(log).filter(is_finite("fuel_level")))
    encoded = payload.encode_payload(
        *map(col, ("timestamp", "id", "lon", "lat", "fuel_level"))
    )
    return readings.select("log_id", "loaded_at", encoded, "id").toDF(
        *MESSAGE_COLUMNS, "id"
    )


def publish(
    log: DataFrame, path: str, load: str | None = None, dry_run: bool = False
) -> None:
    """Publish the log's readings to a source directory for the streaming jobs.

    This is not idempotent. Pass a ``load`` name to guard against publishing twice: reusing a name raises
    ``FileExistsError``. A dry run prints every message instead, fetching one partition at a time.
    """
    messages = log_to_messages(log)
    if dry_run:
        for (text,) in messages.select(col("payload").cast("string")).toLocalIterator():
            print(text)
        return
    files = MessageFiles(log.sparkSession, path)
    if load in files.loads():
        raise FileExistsError(f"{path} has been sent a load named {load} already")
    files.write(messages, load or f"unnamed-{uuid.uuid4().hex}")


def parse_published_readings(messages: DataFrame) -> DataFrame:
    """Parse published messages as a consumer would, returning the payload text and its fields."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in payload.PAYLOAD_FIELDS.items()
    )
    text = col("payload").cast("string")
    parsed = messages.select(
        col("message_id").alias("log_id"),
        text,
        from_json(text, schema).alias("reading"),
    )
    return parsed.select("log_id", "payload", "reading.*")


def messages_to_log_readings(messages: DataFrame) -> DataFrame:
    """Return one reading per valid message, formatted for the log, with its delivery count."""
    readings = decode.decode_valid_readings(messages)
    return (
        readings.groupBy(*readings.columns)
        .count()
        .select(
            "message_id",
            utc_day("publish_time").alias("publish_day"),
            col("count").alias("deliveries"),
            "id",
            "timestamp",
            format_utc_timestamp("timestamp").alias("timestamp_text"),
            "lon",
            "lat",
            wkt_point("lon", "lat").alias("location"),
            "fuel_level",
        )
    )
