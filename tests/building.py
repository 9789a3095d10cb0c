"""Helpers for building test input data and collecting results."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from haulsight.sources.inputs import SCHEMAS

START = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
DEGREES_PER_METRE = 1 / 111_195.1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a flat DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields),
    )


def make_df(spark, schema: str, rows: list):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, **tables: list) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def records(df) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, regardless of the session and system time zones."""
    table = df.toArrow()
    utc_type = _ARROW_TYPES["timestamp"]
    utc_fields = (
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    )
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [
        tuple(record.values())
        for record in records(df.select(*columns).orderBy(*columns))
    ]


def make_log_row(
    log_id: int, seconds: float, fuel_level=50.0, north_metres: float = 0.0, **overrides
) -> dict:
    """Build a log row for machine 1 at longitude 10 degrees east, with no load delay."""
    location = f"POINT(10.0 {north_metres * DEGREES_PER_METRE})"
    row = {
        "log_id": log_id,
        "id": 1,
        "timestamp": timestamp_at(seconds),
        "fuel_level": fuel_level,
        "location": location,
    }
    return row | {"loaded_at": timestamp_at(seconds)} | overrides


def make_message(
    message_id: int,
    published: float,
    stamped: int,
    fuel_level: float = 50.0,
    **overrides,
) -> dict:
    """Build a valid message for machine 1."""
    payload = {
        "timestamp": int(timestamp_at(stamped).timestamp()),
        "id": 1,
        "x": 0.0,
        "y": 10.0,
        "fuel_level": fuel_level,
    }
    return {
        "message_id": message_id,
        "publish_time": timestamp_at(published),
        "payload": json.dumps(payload | overrides).encode(),
    }
