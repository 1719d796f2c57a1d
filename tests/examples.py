"""Short logs with hand-computed expected results, shared by the batch and streaming tests.

The users and the malformed records are synthetic test data.
"""

from tests.support import START, payment

LINES = [
    (1, None, "counting Spark lines"),
    (2, None, "counting Spark again"),
    (3, None, "GO go Go"),
    (4, "key", None),
]
EXPECTED_WORD_COUNT_UPDATES = [
    ("counting", 1),
    ("spark", 1),
    ("lines", 1),
    ("counting", 2),
    ("spark", 2),
    ("again", 1),
    ("go", 1),
    ("go", 2),
    ("go", 3),
]

VOTES = [
    (1, None, "ann,blue"),
    (2, None, "ben,green"),
    (3, None, "ANN,Red"),
    (4, None, "cy,red,extra"),
    (5, None, "ben,yellow"),
    (6, None, "no comma"),
    (7, None, "dee, red"),
    (8, None, ",green"),
    (9, None, "cy,red"),
    (10, None, "eve,"),
]
EXPECTED_COLOR_COUNT_UPDATES = [
    (1, 1, "blue", 1),
    (2, 1, "green", 1),
    (3, 0, "blue", 0),
    (3, 1, "red", 1),
    (4, 1, "red", 2),
    (8, 1, "green", 2),
    (9, 0, "red", 1),
    (9, 1, "red", 2),
]

# Row 11 is a retry of row 2, and row 12 is an identical payment with its own ID. Row 13 retries an unparseable row.
TRANSACTIONS = [
    (1, "a", payment(10, "2024-01-01T00:00:05Z"), START, None),
    (2, "a", payment(20, "2024-01-01T00:00:01Z"), START, 72),
    (3, "a", payment(-5.9, "2024-01-01T00:00:06.120999Z"), START, None),
    (4, "b", payment("7", "1969-01-01T00:00:00Z"), START, None),
    (5, "b", payment(None, "2024-01-02T00:00:00Z"), START, None),
    (6, "b", payment(True, "2024-01-02T00:00:00Z"), START, None),
    (7, None, payment(1), START, None),
    (8, "b", '{"time":"2024-01-02T00:00:00Z"}', START, 78),
    (9, "b", payment(1, "bad"), START, None),
    (10, "b", payment(2**31 - 1, "2024-01-02T00:00:00Z"), START, None),
    (11, "a", payment(20, "2024-01-01T00:00:01Z"), START, 72),
    (12, "a", payment(20, "2024-01-01T00:00:01Z"), START, 73),
    (13, "b", payment(1000), START, 78),
]
EXPECTED_BALANCE_UPDATES = [
    (1, "a", '{"count":1,"balance":10,"time":"2024-01-01T00:00:05Z"}'),
    (2, "a", '{"count":2,"balance":30,"time":"2024-01-01T00:00:05Z"}'),
    (3, "a", '{"count":3,"balance":25,"time":"2024-01-01T00:00:06.120Z"}'),
    (4, "b", '{"count":1,"balance":7,"time":"1970-01-01T00:00:00Z"}'),
    (5, "b", '{"count":2,"balance":7,"time":"2024-01-02T00:00:00Z"}'),
    (6, "b", '{"count":3,"balance":8,"time":"2024-01-02T00:00:00Z"}'),
    (10, "b", '{"count":4,"balance":2147483655,"time":"2024-01-02T00:00:00Z"}'),
    (12, "a", '{"count":4,"balance":45,"time":"2024-01-01T00:00:06.120Z"}'),
]
EXPECTED_QUARANTINED = [
    (8, TRANSACTIONS[7][2], "no_amount"),
    (9, TRANSACTIONS[8][2], "bad_time"),
]

PROFILES = [
    (1, "ada", "First=Ada"),
    (4, "ada", "First=Adaline"),
    (7, "cy", "First=Cy"),
    (9, "cy", None),
    (10, "dee", "First=Dee"),
    (11, "dee", None),
]
PURCHASES = [
    (2, "ada", "Tea"),
    (3, "bo", "Rice"),
    (5, "ada", "Salt"),
    (6, "cy", "Lamp"),
    (8, "cy", "Ink"),
    (12, "dee", "Map"),
]
EXPECTED_ENRICHED = [
    (2, "ada", "Purchase=Tea,UserInfo=[First=Ada]", True),
    (3, "bo", "Purchase=Rice,UserInfo=null", False),
    (5, "ada", "Purchase=Salt,UserInfo=[First=Adaline]", True),
    (6, "cy", "Purchase=Lamp,UserInfo=null", False),
    (8, "cy", "Purchase=Ink,UserInfo=[First=Cy]", True),
    (12, "dee", "Purchase=Map,UserInfo=null", False),
]
