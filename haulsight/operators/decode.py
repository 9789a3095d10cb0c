"""Decode raw messages into typed readings and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from haulsight.functions import payload
from haulsight.operators.rows import ensure_parallelism, with_pushdown_barrier

ARRIVAL_ORDER = ("publish_time", "message_id")
READING_COLUMNS = ("id", "timestamp", "lon", "lat", "fuel_level")
READING_SCHEMA = (
    "message_id bigint, publish_time timestamp, id bigint, timestamp timestamp, "
    "lon double, lat double, fuel_level double"
)
REJECTION_SCHEMA = "message_id bigint, publish_time timestamp, reason string, payload_bytes bigint, payload binary"

_IS_VALID_SQL = f"""(
    timestamp BETWEEN 0 AND {payload.MAX_EPOCH_SECONDS} AND id IS NOT NULL
    AND abs(x) <= 90 AND abs(y) <= 180 AND abs(fuel_level) < double('infinity')
) IS TRUE"""
# ``types`` holds the JSON types of the payload fields; the first two must be integers.
_REJECTION_REASON_SQL = """CASE
    WHEN payload_bytes = 0 THEN 'empty'
    WHEN NOT is_valid_utf8(string(payload)) THEN 'not_utf8'
    WHEN object IS NULL THEN 'not_json_object'
    WHEN array_contains(types, 'null') THEN 'missing_field'
    WHEN slice(types, 1, 2) != array('integer', 'integer')
        OR size(array_except(types, array('integer', 'number'))) > 0 THEN 'wrong_type'
    ELSE 'out_of_range'
END"""


def _typed_field_sql(position: int, name: str) -> str:
    """Build SQL that casts a payload field, yielding null unless it is a numeric literal of the declared type."""
    token = payload.field_token_sql(name)
    data_type = payload.PAYLOAD_FIELDS[name]
    is_number = rf"{token} RLIKE r'\A{payload.NUMBER_PATTERNS[data_type]}\z'"
    value_sql = (
        f"CASE WHEN is_plain THEN numbers[{position}] WHEN {is_number} THEN {token} END"
    )
    return f"try_cast({value_sql} AS {data_type}) AS {name}"


def decode(messages: DataFrame) -> DataFrame:
    """Decode and validate every message without failing on malformed input.

    Adds ``id``, ``timestamp``, ``lon``, ``lat``, ``fuel_level``, ``payload_bytes`` and ``valid``. The reading
    columns are meaningful only for valid rows. ``payload`` is retained only for invalid rows, for use by
    :func:`select_rejected_messages`.
    """
    extracted = ensure_parallelism(messages).withColumn(
        "numbers", payload.extract_numeric_fields(col("payload"))
    )
    extracted = extracted.withColumn(
        "is_plain", expr("NOT array_contains(numbers, '')")
    )
    parsed = payload.with_parsed_payload(extracted, expr("if(is_plain, NULL, payload)"))
    fields_sql = ", ".join(
        _typed_field_sql(position, name)
        for position, name in enumerate(payload.PAYLOAD_FIELDS)
    )
    typed = with_pushdown_barrier(parsed, "members", expr(f"struct({fields_sql})"))
    validated = typed.select(*messages.columns, "members.*").withColumn(
        "valid", expr(_IS_VALID_SQL)
    )
    return validated.withColumnsRenamed({"y": "lon", "x": "lat"}).withColumns(
        {
            "timestamp": expr("timestamp_seconds(if(valid, timestamp, NULL))"),
            "payload_bytes": expr("coalesce(octet_length(payload), 0L)"),
            "payload": expr("if(valid, NULL, payload)"),
        }
    )


def readings(decoded: DataFrame) -> DataFrame:
    """Return the valid readings from decoded messages."""
    return decoded.filter("valid").drop("valid", "payload", "payload_bytes")


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and the first failed check as ``reason``."""
    types = array(
        *(
            expr(payload.json_type(payload.field_token_sql(name)))
            for name in payload.PAYLOAD_FIELDS
        )
    )
    rejected = payload.with_parsed_payload(
        decoded.filter("NOT valid"), col("payload")
    ).withColumn("types", types)
    with_reason = with_pushdown_barrier(rejected, "reason", expr(_REJECTION_REASON_SQL))
    return with_reason.select(
        "message_id", "publish_time", "reason", "payload_bytes", "payload"
    )


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid readings."""
    return readings(decode(messages))
