"""Test that readings corrupted by known faults are recovered exactly, and that no other messages are recovered.

All payloads are synthetic and deliberately corrupted.
"""

import json
from itertools import combinations

from haulsight.operators import decode
from haulsight.plans.salvage import REPAIRS, repair_rejected_messages
from tests.building import timestamp_at, make_df, collect_sorted_tuples

READING = {
    "timestamp": int(timestamp_at(7).timestamp()),
    "id": 2**40,
    "x": -6.39885509,
    "y": 107.3048334,
    "fuel_level": 89.2,
}


def make_malformed_payload(faults: tuple[str, ...], **overrides) -> bytes:
    fields = READING | overrides
    if "swapped_axes" in faults:
        fields |= {"x": fields["y"], "y": fields["x"]}
    if "milliseconds" in faults:
        fields["timestamp"] = fields["timestamp"] * 1000 + 999
    if "quoted_number" in faults:
        fields = {name: str(value) for name, value in fields.items()}
    if "name_case" in faults:
        fields = {name.title(): value for name, value in fields.items()}
    text = json.dumps(fields)
    return (text.replace('"', "'") if "single_quotes" in faults else text).encode()


def salvage_payloads(spark, payloads: list) -> list[tuple]:
    messages_df = make_df(
        spark,
        "gps_messages",
        [
            (message_id, timestamp_at(9), payload)
            for message_id, payload in enumerate(payloads)
        ],
    )
    rejected_df = decode.select_rejected_messages(decode.decode(messages_df))
    return collect_sorted_tuples(
        repair_rejected_messages(rejected_df),
        "message_id",
        "repairs",
        *decode.READING_COLUMNS
    )


def test_repairs_every_fault_combination(spark):
    fault_combinations = [
        faults
        for size in range(1, len(REPAIRS) + 1)
        for faults in combinations(REPAIRS, size)
    ]
    reading = (
        READING["id"],
        timestamp_at(7),
        READING["y"],
        READING["x"],
        READING["fuel_level"],
    )
    expected = [
        (message_id, ",".join(faults), *reading)
        for message_id, faults in enumerate(fault_combinations)
    ]
    assert (
        salvage_payloads(
            spark, [make_malformed_payload(faults) for faults in fault_combinations]
        )
        == expected
    )


def test_repair_excludes_valid_and_unrecoverable_messages(spark):
    unrecoverable_payloads = [
        None,
        b"",
        b"\xff",
        make_malformed_payload(("milliseconds",))[:-9],
        make_malformed_payload(("single_quotes",), fuel_level=None),
        make_malformed_payload(("quoted_number",), id="unit7"),
        make_malformed_payload((), x=120.0),
        make_malformed_payload((), timestamp=10**15),
    ]
    assert (
        salvage_payloads(spark, [make_malformed_payload(()), *unrecoverable_payloads])
        == []
    )


def test_extra_uppercase_field_does_not_override_canonical_field(spark):
    ((_, repairs, machine_id, *_),) = salvage_payloads(
        spark, [make_malformed_payload(("milliseconds",), ID=5)]
    )
    assert (repairs, machine_id) == ("milliseconds", READING["id"])
