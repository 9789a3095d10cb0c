"""Test that the decoder accepts, parses and rejects payloads exactly as a strict JSON parser would.

All payloads are synthetic, and most are deliberately corrupted.
"""

import json
import math
import random
from collections import Counter
from dataclasses import dataclass

import pytest

from haulsight.functions.payload import MAX_EPOCH_SECONDS, PAYLOAD_FIELDS
from haulsight.operators import decode
from haulsight.plans.messages import schema_drift_report
from tests.building import timestamp_at, make_df, records, collect_sorted_tuples

GOOD = b'{"timestamp": 1705294653, "id": 10187, "x": 36.2583, "y": -179.995, "fuel_level": 92.57}'
NUMBERS = [
    *"0 -0 7 -90 90 180.0 90.0000001 -180.5 1.0 1e1 2E-3 1e400 -1e-400 0.1000000000000000055511151231257827".split(),
    *"253402300799 253402300800 9223372036854775807 -9223372036854775808 9223372036854775808".split(),
]
OTHER_VALUES = [
    *'null true false "12" "" "é" "a\\"b\\\\" "\\u0078" "}" [] [1,[2]] {} {"id":5} {"a":{"x":1}} {"x":"{"}'.split(),
    *'01 1. .5 +1 NaN Infinity -Infinity 0x1F 1_0 \'a\' "\t" "\\q" [1,] tru'.split(" "),
]
OTHER_NAMES = [
    "modem",
    "Timestamp",
    " id",
    "end",
    "error",
    "body",
    "",
    "\\u0069d",
    "x\\n",
    "é",
]
NOISE_BYTES = [
    b" ",
    b"\n",
    b"\x0c",
    b"\x00",
    b",",
    b'"',
    b"}",
    b"{",
    b"]",
    b"\\",
    b"\xff",
    b"\xef\xbb\xbf",
    b"/**/",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    GOOD + GOOD,
    GOOD + b" x",
    b"[" + GOOD + b"]",
    GOOD + b',{"end":""}]}',
    GOOD + b',{"end":""}],"body":[' + GOOD,
    GOOD[:-1] + b",}",
    GOOD[:-1] + b', "note": "\xed\xa0\x80"}',
    GOOD[:-1] + ', "note": "�"}'.encode(),
    GOOD[:-1] + b', "diag": "' + b"E1 " * 30_000 + b'"}',
    GOOD[:-1] + b"".join(b', "k%d": 1' % i for i in range(3_000)) + b"}",
    GOOD[:-1] + b', "deep": ' + b"[" * 200 + b"]" * 200 + b"}",
]


@dataclass(frozen=True)
class JsonNumber:
    text: str
    json_type: str


def strict_members(payload: bytes | None) -> dict | str:
    """Parse the payload as strict JSON and return its top-level fields or the rejection reason."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if not payload:
        return "empty"
    try:
        parsed = json.loads(
            payload.decode(),
            parse_int=lambda text: JsonNumber(text, "integer"),
            parse_float=lambda text: JsonNumber(text, "number"),
            parse_constant=reject_constant,
        )
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json_object"
    return parsed if isinstance(parsed, dict) else "not_json_object"


def expected_outcome(payload: bytes | None) -> tuple | str:
    fields = strict_members(payload)
    if isinstance(fields, str):
        return fields
    values = [fields.get(name) for name in PAYLOAD_FIELDS]
    if None in values:
        return "missing_field"
    types = [
        value.json_type if isinstance(value, JsonNumber) else "other"
        for value in values
    ]
    if "other" in types or types[:2] != ["integer", "integer"]:
        return "wrong_type"
    timestamp, machine_id = (int(value.text) for value in values[:2])
    lat, lon, fuel_level = (float(value.text) for value in values[2:])
    in_range = (
        0 <= timestamp <= MAX_EPOCH_SECONDS
        and -(2**63) <= machine_id < 2**63
        and math.isfinite(fuel_level)
    )
    return (
        (machine_id, timestamp, lon, lat, fuel_level)
        if in_range and abs(lat) <= 90 and abs(lon) <= 180
        else "out_of_range"
    )


def random_payload(rng: random.Random) -> bytes:
    def choose_value(default: str) -> str:
        return rng.choice(
            rng.choices([[default], NUMBERS, OTHER_VALUES], [16, 3, 1])[0]
        )

    fields = [
        (name, choose_value(default))
        for name, default in zip(
            PAYLOAD_FIELDS, ["1705294653", "4", "-6.4", "107.3", "89.2"]
        )
    ]
    for _ in range(rng.choice([0, 0, 1, 2])):
        fields.append(
            (
                rng.choice([*OTHER_NAMES, *PAYLOAD_FIELDS]),
                rng.choice(NUMBERS + OTHER_VALUES),
            )
        )
    rng.shuffle(fields)
    comma, colon = rng.choice(
        [(", ", ": "), (", ", ": "), (",", ":"), (" ,\r\n\t", " : ")]
    )
    included_fields = fields[rng.random() < 0.05 :]
    payload = (
        "{"
        + comma.join(f'"{name}"{colon}{text}' for name, text in included_fields)
        + "}"
    ).encode()
    if rng.random() < 0.25:
        offset = rng.choice([0, len(payload), rng.randrange(len(payload))])
        payload = (
            payload[:offset]
            + rng.choice([b"", *NOISE_BYTES])
            + payload[offset + rng.randint(0, 1) :]
        )
    return payload


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    rng = random.Random(5)
    return EDGE_CASE_PAYLOADS + [random_payload(rng) for _ in range(12_000)]


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return make_df(
        spark,
        "gps_messages",
        [
            (message_id, timestamp_at(0), payload)
            for message_id, payload in enumerate(payloads)
        ],
    )


def test_decoder_matches_strict_json_parser(messages, payloads):
    decoded_df = decode.decode(messages)
    columns = (
        "message_id",
        "id",
        "unix_seconds(timestamp)",
        "lon",
        "lat",
        "fuel_level",
    )
    readings_df = decode.readings(decoded_df).selectExpr(*columns)
    actual = {row[0]: tuple(row[1:]) for row in readings_df.collect()}
    actual |= {
        row.message_id: row.reason
        for row in decode.select_rejected_messages(decoded_df).collect()
    }

    expected = [expected_outcome(payload) for payload in payloads]
    mismatched_ids = [
        message_id
        for message_id, outcome in enumerate(expected)
        if actual.get(message_id) != outcome
    ]
    assert [
        (payloads[message_id], actual.get(message_id)) for message_id in mismatched_ids
    ] == []
    outcome_counts = Counter(
        outcome if isinstance(outcome, str) else "valid" for outcome in expected
    )
    assert len(outcome_counts) == 7 and outcome_counts["valid"] > 3_000


def test_rejected_messages_preserve_raw_payload(messages, payloads):
    for row in records(decode.select_rejected_messages(decode.decode(messages))):
        raw_payload = payloads[row["message_id"]]
        assert (row["payload"], row["payload_bytes"]) == (
            raw_payload,
            len(raw_payload or b""),
        )


def test_schema_drift_counts_last_value_of_each_field(messages, payloads):
    def get_json_type(value) -> str:
        type_names = {
            type(None): "null",
            bool: "boolean",
            str: "string",
            list: "array",
            dict: "object",
        }
        return (
            value.json_type
            if isinstance(value, JsonNumber)
            else type_names[type(value)]
        )

    objects = (
        fields for fields in map(strict_members, payloads) if isinstance(fields, dict)
    )
    expected = Counter(
        (name, get_json_type(value))
        for fields in objects
        for name, value in fields.items()
    )
    actual = collect_sorted_tuples(
        schema_drift_report(messages), "member", "json_type", "messages"
    )
    assert {(field, json_type): count for field, json_type, count in actual} == expected


def test_quarantines_payloads_exceeding_parser_limits(spark):
    def make_extra_fields(depth: int, num_digits: int, name_length: int) -> list[str]:
        return [
            f'"a": {"[" * depth}{"]" * depth}',
            f'"a": [{"1" * num_digits}]',
            f'"{"a" * name_length}": []',
        ]

    fields = make_extra_fields(900, 1_000, 49_000) + make_extra_fields(
        1_100, 1_200, 60_000
    )
    payloads = [GOOD[:-1] + f", {field}}}".encode() for field in fields]
    decoded_df = decode.decode(
        make_df(
            spark,
            "gps_messages",
            [(n, timestamp_at(0), payload) for n, payload in enumerate(payloads)],
        )
    )
    assert collect_sorted_tuples(decode.readings(decoded_df), "message_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        collect_sorted_tuples(
            decode.select_rejected_messages(decoded_df), "message_id", "payload"
        )
        == list(enumerate(payloads))[3:]
    )
