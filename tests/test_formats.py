"""Test parsing and serialization of each record format. All malformed values are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from logfold.functions.instants import format_iso_timestamp, parse_instant, utc_date
from logfold.functions.json_values import truncate_decimal
from logfold.functions.payloads import (
    decode_count,
    encode_count,
    format_transaction_json,
)
from logfold.functions.profiles import fields, mail_domain
from logfold.functions.text import tokens, words
from logfold.plans.records import parse_transactions
from tests.support import START, create_dataframe, payment, collect_sorted_rows

TIME_FIELD = '"time":"2024-03-01T00:00:00Z"'


def evaluate(spark, column_fn, inputs, data_type="STRING"):
    inputs = list(inputs)
    df = create_dataframe(
        spark, list(enumerate(inputs)), f"number INT, value {data_type}"
    )
    return {
        inputs[index]: result
        for index, result in collect_sorted_rows(
            df.select("number", column_fn(F.col("value")))
        )
    }


def get_parsed_column(spark, payloads, column):
    payloads = list(payloads)
    log_df = create_dataframe(
        spark, [(seq, "key", payload) for seq, payload in enumerate(payloads)]
    )
    return {
        payloads[seq]: result
        for seq, result in collect_sorted_rows(
            parse_transactions(log_df).select("seq", column)
        )
    }


def test_tokens_keep_only_leading_and_inner_empty_strings(spark):
    expected = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "  ": None,
        None: None,
        "A\tb,\n": ["a\tb,\n"],
        "a ": ["a "],
        "ΟΔΟΣ İI": ["οδος", "i̇i"],
    }
    assert evaluate(spark, tokens, expected) == expected


def test_words_exclude_empty_tokens(spark):
    expected = {" A  b ": ["a", "b"], "": [], None: None}
    assert evaluate(spark, words, expected) == expected


def test_timestamps_round_trip_with_millisecond_precision(spark):
    expected = {
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00Z",
        "2024-01-01T00:00:06.1Z": "2024-01-01T00:00:06.100Z",
        "2024-01-01T00:00:06.012999999Z": "2024-01-01T00:00:06.012Z",
        "2024-01-01T00:00:06.0009Z": "2024-01-01T00:00:06Z",
        "1969-12-31T23:59:59.9995Z": "1969-12-31T23:59:59.999Z",
        "1582-10-10T00:00:00Z": "1582-10-10T00:00:00Z",
        "0001-01-01T00:00:00Z": "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59.999Z": "9999-12-31T23:59:59.999Z",
    }
    assert (
        evaluate(
            spark, lambda text: format_iso_timestamp(parse_instant(text)), expected
        )
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        "2023-02-29T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00.0123456789Z",
        "2024-01-01T00:00:00+00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01T00:00:00.abcZ",
        "2024-01-01",
        "",
    ]
    assert evaluate(spark, parse_instant, invalid_timestamps) == dict.fromkeys(
        invalid_timestamps
    )


def test_dates_use_utc_day_boundaries(spark):
    expected = {
        "1969-12-31T23:59:59.999Z": date(1969, 12, 31),
        "2024-03-01T00:00:00Z": date(2024, 3, 1),
    }
    assert (
        evaluate(spark, lambda text: utc_date(parse_instant(text)), expected)
        == expected
    )


def test_decimal_strings_truncate_exactly(spark):
    rng = random.Random(0)

    def random_digits(max_length):
        return "".join(rng.choices("0019", k=rng.randint(1, max_length)))

    inputs = {
        f"{rng.choice('+- ')}{random_digits(21)}.{random_digits(45)}e{rng.randint(-22, 22)}"
        for _ in range(400)
    }
    inputs |= {
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808.9",
        ".5",
        "5.",
        "0e999",
        "1e-999",
    }
    truncated = {text: int(Decimal(text)) for text in inputs}
    expected = {
        text: number if -(2**63) <= number < 2**63 else None
        for text, number in truncated.items()
    }
    expected |= dict.fromkeys(
        [".", "-", "e5", "1e", "1,5", "0x10", "NaN", "\t1", "١", "1e" + "9" * 400]
    )
    assert evaluate(spark, truncate_decimal, expected) == expected


def test_amounts_of_any_json_type_are_coerced(spark):
    amounts = {
        "42": 42,
        "-0": 0,
        "-5.9": -5,
        "0.5E1": 5,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        "1e400": 0,
        '" +1.9e1 "': 19,
        '"73,50"': 0,
        "true": 1,
        '"true"': 0,
        "false": 0,
        "null": 0,
        "[9]": 0,
        '{"amount":9}': 0,
        '{"a":1,"a":2}': 0,
        '[{"a":1,"a":2},3]': 0,
        "0.99999999999999999999": 0,
        "0." + "9" * 50: 0,
        "9.223372036854775807e18": 2**63 - 1,
        '2.5,"memo":"' + '1 \\" ' * 50_000 + '"': 2,
        '1,"amount":2': 2,
    }
    expected = {
        f'{{"name":"n","amount":{text},{TIME_FIELD}}}': amount
        for text, amount in amounts.items()
    }
    assert get_parsed_column(spark, expected, "amount") == expected


def test_first_matching_reject_reason_is_reported(spark):
    expected = {
        None: "null_value",
        "": "bad_json",
        "null": "bad_json",
        "57": "bad_json",
        f"[{payment(1)}]": "bad_json",
        payment(1)[:-1]: "bad_json",
        payment(1) + " x": "bad_json",
        payment(1) + "," + payment(2): "bad_json",
        payment(1) + "]": "bad_json",
        payment(1) + "]{}": "bad_json",
        payment(1).replace('"', "'"): "bad_json",
        payment(1).replace(":1", ":01"): "bad_json",
        payment(1).replace("ignored", "a\tb"): "bad_json",
        payment(float("nan")): "bad_json",
        "{}": "no_amount",
        f'{{"Amount":1,"fee":{{"amount":1}},{TIME_FIELD}}}': "no_amount",
        '{"amount":1}': "bad_time",
        '{"amount":1,"time":1709251200000}': "bad_time",
        f'{{"amount":1,{TIME_FIELD},"time":null}}': "bad_time",
        payment(1, "2024-03-01"): "bad_time",
        f' {{ {TIME_FIELD} , "x":{{"a":1,"a":2}}, "\\u0061mount" : 1 }}\n': None,
    }
    assert get_parsed_column(spark, expected, "reject_reason") == expected


def test_name_is_parsed_only_from_json_strings(spark):
    names = {
        '"zoë,:"': "zoë,:",
        '""': "",
        r'"a\"b"': 'a"b',
        '"5"': "5",
        "5": None,
        "null": None,
        '["a"]': None,
    }
    expected = {
        f'{{"name":{text},"amount":1,{TIME_FIELD}}}': name
        for text, name in names.items()
    }
    assert get_parsed_column(spark, expected, "name") == expected


def test_exported_names_use_minimal_json_escaping(spark):
    names = ["", 'a"\\/', "zoë 🙂", "a\nb"]
    exported = evaluate(
        spark,
        lambda name: format_transaction_json(name, F.lit(-5), F.lit(START)),
        names,
    )
    assert exported == {
        name: f'{{"name":{json.dumps(name, ensure_ascii=False)},"amount":-5,{TIME_FIELD}}}'
        for name in names
    }


def test_counts_round_trip_as_big_endian_int64(spark):
    counts = [0, 258, -1, 2**63 - 1]
    assert evaluate(spark, encode_count, counts, "BIGINT") == {
        n: n.to_bytes(8, "big", signed=True) for n in counts
    }
    assert evaluate(
        spark, lambda n: decode_count(encode_count(n)), counts, "BIGINT"
    ) == {n: n for n in counts}


def test_profile_fields(spark):
    expected = {
        "a=1,junk,b=,a=2=3,=x, a=4": {"a": "2=3", "b": "", "": "x", " a": "4"},
        "": {},
        "null": {},
        None: {},
    }
    assert {
        profile: dict(parsed)
        for profile, parsed in evaluate(spark, fields, expected).items()
    } == expected


def test_mail_domains(spark):
    expected = {
        "Email=A@B@Mail.example ,Last=x": "mail.example ",
        "Email=a@one.example,Email=none": None,
        "OldEmail=a@one.example": None,
        "Email=a@": "",
        None: None,
    }
    assert evaluate(spark, mail_domain, expected) == expected
