"""Compare the transaction parser with Python's JSON parser on generated and randomly corrupted payloads.

All payloads are synthetic.
"""

import json
import random
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from logfold.plans.records import parse_transactions
from logfold.plans.transactions import payload_schema_drift
from logfold.sources.datasets import TRANSACTIONS
from tests.support import at, create_dataframe, collect_sorted_rows, write_data_dir

NAMES = [
    '"ada"',
    '""',
    '"7"',
    '"true"',
    '"[x"',
    '"a,b:c"',
    r'"q\"\\\n\u00e9"',
    '"🙂"',
    "7",
    "null",
    "true",
    '{"a":1}',
]
NUMBERS = [
    "0",
    "42",
    "-7",
    "-0.9",
    "3.999",
    "12e1",
    "1.5E-1",
    "-25e-1",
    "2147483648",
    "9223372036854775807",
    "1e19",
]
NUMERIC_STRINGS = [
    '"12"',
    '" -3.5 "',
    '"+.5e1"',
    '"007"',
    '"5."',
    '"1 2"',
    '"NaN"',
    '"1d"',
    r'"\u0031"',
    r'"1\n"',
    '""',
]
NON_NUMERIC_AMOUNTS = [
    "true",
    "false",
    "null",
    '"true"',
    '"null"',
    "[]",
    "[5]",
    "{}",
    '{"amount":5}',
]
VALID_TIMESTAMPS = [
    '"2024-02-29T23:59:59Z"',
    '"2024-03-01T09:30:00.25Z"',
    '"1969-12-31T23:59:59.999999999Z"',
]
INVALID_TIMESTAMPS = [
    '"2023-02-29T00:00:00Z"',
    '"2024-03-01"',
    "5",
    "null",
    '["2024-03-01T09:30:00Z"]',
]
VALUES_BY_FIELD = {
    "name": NAMES,
    "amount": NUMBERS + NUMERIC_STRINGS + NON_NUMERIC_AMOUNTS,
    "time": 6 * VALID_TIMESTAMPS + INVALID_TIMESTAMPS,
    "Amount": NUMBERS,
    "fee": NON_NUMERIC_AMOUNTS,
}


def generate_json_payload(rng):
    fields = ["name", "amount", "time"]
    if rng.random() < 0.6:
        fields = rng.sample(fields, 3) + rng.choices(
            list(VALUES_BY_FIELD), k=rng.randrange(3)
        )
    whitespace = rng.choice(["", "", "", " ", "\n\t"])
    payload = (
        "{"
        + ",".join(
            f'{whitespace}"{field}":{whitespace}{rng.choice(VALUES_BY_FIELD[field])}'
            for field in fields
        )
        + "}"
        + whitespace
    )
    if rng.random() < 0.4:
        position = rng.randrange(len(payload) + 1)
        payload = (
            payload[:position]
            + rng.choice(["", *"{}[]\",:\\ \t0-.eZ'/"])
            + payload[position + rng.randrange(2) :]
        )
    return payload


def parse_integer_amount(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    ):
        value = Decimal(value)
    if isinstance(value, Decimal):
        return int(value) if -(2**63) - 1 < value < 2**63 else 0
    return int(value is True)


def parse_payload_time(value):
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z", value
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)


def parse_json_object(payload):
    try:
        parsed = json.loads(payload or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_transaction_in_python(payload):
    fields = parse_json_object(payload)
    if fields is None:
        return None, None, None, "bad_json"
    if "amount" not in fields:
        return None, None, None, "no_amount"
    name = fields.get("name")
    timestamp = parse_payload_time(fields.get("time"))
    if timestamp is None:
        return None, None, None, "bad_time"
    return (
        name if isinstance(name, str) else None,
        parse_integer_amount(fields["amount"]),
        timestamp,
        None,
    )


def test_parser_matches_python_on_random_payloads(spark):
    rng = random.Random(0)
    payloads = [generate_json_payload(rng) for _ in range(50_000)]
    parsed_df = parse_transactions(
        create_dataframe(
            spark, [(seq, "key", payload) for seq, payload in enumerate(payloads)]
        )
    )
    for seq, *actual in collect_sorted_rows(
        parsed_df.select("seq", "name", "amount", "time", "reject_reason")
    ):
        assert tuple(actual) == parse_transaction_in_python(payloads[seq]), payloads[
            seq
        ]


def generate_oversized_payloads():
    """Return valid and malformed payloads beyond Spark's parser limits, including small ones padded with a long first field."""
    rng = random.Random(1)
    time_field = f'"time":{VALID_TIMESTAMPS[0]}'
    digits = "7" * 1001
    amounts = [
        digits,
        f"-3.{digits}",
        f"{digits}e-999",
        f"0{digits}",
        f'"{digits}"',
        "[" * 1001 + "]" * 1001,
    ]
    extras = [*amounts, '{"a":[' * 900 + '"]}"' + "]}" * 900]
    extras += ["[" * 1001 + "]" * 1000 + "}", "[" * 1200 + "1," + "]" * 1200]
    return [
        *(f'{{"amount":{amount},{time_field}}}' for amount in amounts),
        *(f'{{"extra":{extra},"amount":5,{time_field}}}' for extra in extras),
        *(
            f'{{"{"n" * 50_001}{suffix}" :1,"amount":5,{time_field}}}'
            for suffix in ("", "\\x")
        ),
        *(
            generate_json_payload(rng).replace("{", f'{{"extra":[{digits}],', 1)
            for _ in range(3000)
        ),
    ]


def test_parser_matches_python_on_oversized_and_deeply_nested_payloads(spark):
    payloads = generate_oversized_payloads()
    parsed_df = parse_transactions(
        create_dataframe(
            spark, [(seq, "key", payload) for seq, payload in enumerate(payloads)]
        )
    )
    for seq, *actual in collect_sorted_rows(
        parsed_df.select("seq", "name", "amount", "time", "reject_reason")
    ):
        assert tuple(actual) == parse_transaction_in_python(payloads[seq]), payloads[
            seq
        ][-200:]


def test_schema_drift_fields_and_types_match_python(spark, tmp_path):
    rng = random.Random(2)
    payloads = [
        generate_json_payload(rng) for _ in range(5000)
    ] + generate_oversized_payloads()[:15]
    payloads += [
        None,
        "{}",
        "[]",
        r'{"\u0074ime":{"name":1},"":"\":","time":[],"x":false}',
    ]
    json_types = {
        type(None): "null",
        bool: "boolean",
        Decimal: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    expected_schema = {"name": "string", "amount": "number", "time": "string"}
    seqs_by_group = defaultdict(list)
    for seq, payload in enumerate(payloads):
        if (fields := parse_json_object(payload)) is not None:
            observed_schema = {
                name: json_types[type(value)] for name, value in fields.items()
            }
            for field_and_type in (
                dict.fromkeys(expected_schema, "missing") | observed_schema
            ).items():
                seqs_by_group[at(hours=seq // 100).date(), *field_and_type].append(seq)
    expected = sorted(
        (*key, len(seqs), seqs[0], key[1:] in expected_schema.items())
        for key, seqs in seqs_by_group.items()
    )
    records = [
        (seq, None, payload, at(hours=seq // 100))
        for seq, payload in enumerate(payloads)
    ]
    assert (
        collect_sorted_rows(
            payload_schema_drift(
                spark, write_data_dir(tmp_path, {TRANSACTIONS: records})
            )
        )
        == expected
    )
