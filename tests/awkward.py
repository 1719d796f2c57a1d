"""Small logs covering edge cases: a hot key, ties in seq and timestamp, and malformed values.

All names, addresses and corrupted records here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from logfold.sources.datasets import (
    ARCHIVE,
    COMMITS,
    DOCUMENTS,
    BROKER_RECORDS,
    LINES,
    PROFILES,
    PURCHASES,
    TRANSACTIONS,
    VOTES,
    Dataset,
)
from tests.support import at, payment

USERS = ["hub"] * 9 + [
    "HUB",
    " hub",
    "",
    "ada",
    "Ada",
    "bo",
    "cy",
    "dee",
    "zoë",
    'q"\\',
    "🙂",
    "ｚ",
    "7",
]
WORDS = ["go"] * 6 + [
    "Go",
    "",
    "",
    "to",
    "to,",
    "a\tb",
    "x\ny",
    "é",
    "é",
    " ",
    "🙂",
    "ｚ",
    "МИР",
]
PRODUCTS = ["tea"] * 4 + [
    "Tea",
    " tea",
    "",
    "null",
    "a,b",
    '[x]"',
    "two\nlines",
    "🙂",
    "ｚ",
    "p1",
    "p2",
    "p3",
    None,
]
FIELDS = [
    "First=A",
    "First=",
    "Last=b=c",
    "=x",
    "junk",
    "",
    "email=a@b",
    "Email=nobody",
    "Email=@",
    "Email=a@b@ C ",
]
WHOLE_AMOUNTS = [0, 1, 1, 2, 3, 5, -4, -9, -40, 90, 2**31 - 1, -(2**31)]
AMOUNTS = [*WHOLE_AMOUNTS, 2.9, -2.9, "7", " -1.5e1 ", "x", True, None, [1], 2**70]
TIMES = [
    "2024-02-29T23:59:59.999999999Z",
    "2024-03-01T00:00:00Z",
    "2024-03-10T02:30:00.5Z",
    "2024-03-20T12:00:00.0009Z",
    "1969-12-31T23:59:59.9995Z",
    "1500-03-01T00:00:00Z",
    "9999-12-30T00:00:00Z",
]
BAD_TIMES = [
    "2023-02-29T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01",
    "2024-03-01T00:00:00Z\n",
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '{"amount":1',
    '{"time":"2024-03-01T00:00:00Z"}',
    payment(1) + " x",
]


def generate_edge_case_tables(
    seed: int, num_rows: int = 160
) -> dict[Dataset, list[tuple]]:
    """Generate roughly `num_rows` unordered rows for each dataset."""
    rng = random.Random(seed)
    choice = rng.choice
    seq_values = [-(2**63), *range(-20, num_rows + 40), *range(2**63 - 8, 2**63)]

    def random_timestamp():
        day = choice([-2, 0, 0, 1, 2, 9, 17, 24, 29, 30])
        minute = choice([0, 0, 1, 5, 10, 30, 60, 70])
        return at(days=day, minutes=minute) + timedelta(
            microseconds=choice([0, 0, 0, 1, -1])
        )

    def random_key():
        return choice([*USERS, None, f"once{rng.randrange(num_rows)}"])

    def random_line():
        return choice(
            [None, "", "  ", *[" ".join(rng.choices(WORDS, k=rng.randrange(12)))] * 12]
        )

    def random_vote():
        color = choice(
            [
                "red",
                "red",
                "RED",
                "blue",
                "Blue,extra",
                "green",
                "green,",
                " red",
                "pink",
                "",
            ]
        )
        return choice([None, "red", choice(USERS), *[f"{choice(USERS)},{color}"] * 15])

    def random_transaction():
        return choice(
            [
                choice(INVALID_PAYLOADS),
                payment(1, choice(BAD_TIMES)),
                *[payment(choice(AMOUNTS), choice(TIMES))] * 12,
            ]
        )

    def random_profile():
        email_field = (
            f"Email={choice(['m', 'M'])}{rng.randrange(30)}@d{rng.randrange(3)}.example"
        )
        return choice(
            [
                None,
                None,
                "",
                "null",
                *[",".join(rng.choices([*FIELDS, email_field, email_field], k=2))] * 5,
            ]
        )

    def generate_log(generate_value):
        return [
            (seq, random_key(), generate_value(), random_timestamp())
            for seq in rng.sample(seq_values, num_rows)
        ]

    def encode_or_corrupt(text):
        return (
            None
            if text is None
            else choice([b"\xff", b"\xed\xa0\x80", *[text.encode()] * 30])
        )

    value_generators = {
        "lines": random_line,
        "votes": random_vote,
        "transactions": random_transaction,
        "profiles": random_profile,
        "purchases": lambda: choice(PRODUCTS),
    }
    record_positions = sorted(
        {
            (
                choice([*value_generators] * 6 + ["", "Lines", "a/b=ç", "_x"]),
                choice([0, 0, 0, 1, 2**40]),
                rng.randrange(5, 70),
            )
            for _ in range(2 * num_rows)
        }
    )
    archive = [
        (
            *position,
            random_timestamp(),
            encode_or_corrupt(random_key()),
            encode_or_corrupt(value_generators.get(position[0], random_line)()),
        )
        for position in record_positions
    ]
    subscriptions = [
        ("words", "lines"),
        ("words", "votes"),
        ("balances", "transactions"),
        ("enricher", "purchases"),
    ]
    return {
        LINES: generate_log(random_line),
        VOTES: generate_log(random_vote),
        TRANSACTIONS: [
            (*row, choice([None, 0, *[rng.randrange(2 * num_rows)] * 4]))
            for row in generate_log(random_transaction)
        ],
        PROFILES: generate_log(random_profile),
        PURCHASES: generate_log(value_generators["purchases"]),
        ARCHIVE: archive + archive[::7] + archive[-1:] * (num_rows // 4),
        COMMITS: [
            (
                commit_seq,
                *choice(subscriptions),
                choice([0, 1, 9]),
                choice([None, 0, 20, 41, 500]),
                random_timestamp(),
            )
            for commit_seq in rng.sample(range(num_rows), num_rows // 6)
        ],
        DOCUMENTS: [
            (doc_id, random_line(), choice(["en", "EN", "", None]))
            for doc_id in range(num_rows // 2)
        ],
        BROKER_RECORDS: (
            broker_records := [
                (*row, choice([None, rng.randrange(num_rows // 4)])) for row in archive
            ]
        )
        + broker_records[::5],
    }
