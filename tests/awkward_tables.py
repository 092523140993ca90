"""A full set of small synthetic tables covering edge cases. Malformed lines are intentional."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table

# Starts before midnight UTC on the night daylight saving time begins in the test session's time zone.
_BASE_TIME = datetime(2024, 3, 9, 23, tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ITEMS = [7, 7, 7, 8, 9, 10, 70, 0, -3, 2**63 - 1, 2**63 - 2, -(2**63)]
_USERS = [1, 1, 1, 2, 3, 4, -1, 2**63 - 1]
_BEHAVIORS = ["pv"] * 9 + ["cart", "cart", "fav", "buy", "buy", "PV", "pv ", ""]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
_URLS = [
    "/",
    "/",
    "",
    "/item/7",
    "/item/7?x=1",
    "/item/7#a?b",
    "/item/07",
    "/item/-3",
    "item",
    "//a",
    "/￮",
    "/😀",
]
_ADDRESSES = [
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.10",
    "192.0.2.2",
    "2001:db8::1",
    "2001:DB8::1",
    "",
    "198.51.100.9",
]

_BEHAVIOR_LINES = [
    "﻿1,7,1,pv,1710025200",
    "",
    ",,,,",
    "user_id,item_id,category_id,behavior,ts",
    "1,7,1,pv",
    "1,7,1,pv,,",
    "1,7,1,pv,,x",
    "1,7,1,pv,0",
    "1,7,1,pv,-0",
    "1,7,1,pv,-1",
    "1,7,1,pv,9999999999",
    "1,7,1,pv,10000000000",
    "1,7,1,pv,9223372036854775807",
    "+1,+007,-1,pv,000000000000000000001710025200",
    "1,7,1,pv,1710025200,extra,商店",
    "1,7,1,pv,1710025200 ",
    '1,7,1,"pv",1710025200',
    "1, 7,1,pv,1710025200",
    "1,7.0,1,pv,1710025200",
    "1,٧,1,pv,1710025200",
    "1,9223372036854775808,1,pv,1710025200",
    "1,7,2147483648,pv,1710025200",
    "-,7,1,pv,1710025200",
]
_ACCESS_TIMES = [
    "1/1/1970:0:0:0",
    "31/12/1969:23:59:59",
    "30/12/9999:23:59:59",
    "29/02/2024:10:00:00",
    "29/02/2023:10:00:00",
    "00/03/2024:10:00:00",
    "10/13/2024:10:00:00",
    "10/03/2024:24:00:00",
    "10/03/2024:02:60:00",
    "10/03/2024:02:30:60",
    "10/03/24:02:30:00",
    "10/03/2024:02:30",
    "10/03/2024:02:30:00Z",
    "[10/Mar/2024:02:30:00",
]
_ACCESS_LINES = [
    "﻿192.0.2.1 - - 10/03/2024:02:30:00 +0000 GET /",
    "",
    "       ",
    "192.0.2.1 - - 10/03/2024:02:30:00 +0000 GET ",
    "192.0.2.1 - - 10/03/2024:02:30:00 +0000 GET  /after-an-empty-url",
    "   10/03/2024:02:30:00  GET /",
    '192.0.2.1 - - 10/03/2024:02:30:00 +0800 "GET / HTTP/1.1" 200',
    "192.0.2.1\t-\t-\t10/03/2024:02:30:00\t+0000\tGET\t/",
    *(f"192.0.2.1 - - {time} +0000 GET /" for time in _ACCESS_TIMES),
]
_RECORD_VALUES = [
    None,
    b"",
    b"\xff\xfe\x00",
    b"1,7,1,pv,1710025200\n",
    b"1,7,1,pv,1710025200,\xff",
    b"1,7,1,p\nv,0",
]
_PROPS = [
    *(f'{{"k": {item}}}' for item in _ITEMS),
    '{"k": "007"}',
    '{"k": "+7"}',
    '{"k": " 7"}',
    '{"k": 7.0}',
    '{"k": 9223372036854775808}',
    '{"k": null}',
    '{"K": 7}',
    '{"a": {"k": 7}}',
    '[{"k": 7}]',
    "{'k': 7}",
    '{"k": 7} and more',
    '{"k": 7',
    "",
    None,
]


def write_edge_case_tables(output_dir):
    dice = random.Random(20240310)
    tables = {
        "behavior_events": _make_behavior_events(dice),
        "access_events": _make_access_events(dice),
        "behavior_lines": _make_numbered_lines(
            dice, _BEHAVIOR_LINES, _make_behavior_line
        ),
        "access_lines": _make_numbered_lines(dice, _ACCESS_LINES, _make_access_line),
        "behavior_topic": _make_topic_records(dice),
        "offset_commits": _make_offset_commits(),
        "events": [
            (
                _random_event_time(dice).replace(tzinfo=None),
                1,
                dice.choice(["view", "view", "View", None]),
                props,
            )
            for props in _PROPS * 8
        ],
        "market_events": _make_behavior_events(dice),
        "account_bans": [
            (index, user, _random_event_time(dice))
            for index, user in enumerate([1, 1, None, 99, 2**63 - 1])
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_event_time(dice):
    """Return a random timestamp on or near a five-minute boundary."""
    jitter_us = dice.choice([0, 0, 0, 1, -1, 999, 1000, -1000, 60_000_000, 123_456_789])
    return _BASE_TIME + timedelta(
        minutes=5 * dice.randrange(90), microseconds=jitter_us
    )


def _random_arrival_time(dice, event_time):
    return event_time + timedelta(
        seconds=dice.choice([0, 0, 0, -20, 10, 60, 300, 3600, 86_400, -86_400])
    )


def _with_nulls_and_duplicates(dice, rows):
    """Randomly set values to null, except in the last column, and duplicate some rows."""
    rows_with_nulls = [
        (*(None if dice.random() < 0.04 else value for value in row[:-1]), row[-1])
        for row in rows
    ]
    return rows_with_nulls + dice.sample(rows_with_nulls, len(rows_with_nulls) // 8)


def _make_behavior_events(dice):
    rows = [
        (
            *map(dice.choice, [_USERS, _ITEMS, range(-1, 7), _BEHAVIORS]),
            ts,
            _random_arrival_time(dice, ts),
        )
        for ts in (_random_event_time(dice) for _ in range(900))
    ]
    hour_start = _BASE_TIME + timedelta(hours=2)
    # Users on either side of the thresholds for high hourly activity and crawler basket size.
    boundary_rows = [
        (size, item, 1, "pv", hour_start, hour_start)
        for size in (40, 41, 50, 51)
        for item in range(100, 100 + size)
    ]
    stale_rows = [
        (1, 7, 1, "pv", ts, _BASE_TIME - timedelta(days=3))
        for ts in (_EPOCH, _BASE_TIME - timedelta(days=400))
    ]
    return _with_nulls_and_duplicates(dice, rows) + boundary_rows + stale_rows


def _make_access_events(dice):
    methods = ["GET"] * 6 + ["POST", "get"]
    accounts = ["-", "-", "", "ann", "Ann"]
    rows = [
        (
            *map(dice.choice, [_ADDRESSES, accounts]),
            ts,
            *map(dice.choice, [methods, _URLS]),
            _random_arrival_time(dice, ts),
        )
        for ts in (_random_event_time(dice) for _ in range(300))
    ]
    # IP addresses on either side of the flood and proxy detection thresholds.
    boundary_rows = [
        (
            f"203.0.113.{size}",
            f"user{size}-{index}",
            _BASE_TIME,
            "GET" if index % 2 else None,
            "/",
            _BASE_TIME,
        )
        for size in (19, 20, 21)
        for index in range(size)
    ]
    chain_rows = [
        (
            f"198.51.100.{100 + (n + 1) // 2}",
            f"link{n // 2}",
            None,
            None,
            None,
            _BASE_TIME,
        )
        for n in range(60)
    ]
    stale_rows = [
        ("192.0.2.1", "-", _EPOCH, "GET", "/", _BASE_TIME - timedelta(days=3))
    ]
    return (
        _with_nulls_and_duplicates(dice, rows) + boundary_rows + chain_rows + stale_rows
    )


def _make_behavior_line(dice):
    return f"{dice.choice(_USERS)},{dice.choice(_ITEMS)},1,{dice.choice(_BEHAVIORS)},{int(_random_event_time(dice).timestamp())}"


def _make_access_line(dice):
    return f"{dice.choice(_ADDRESSES)} - - {_random_event_time(dice):%d/%m/%Y:%H:%M:%S} +0000 GET {dice.choice(_URLS)} HTTP/1.1"


def _make_numbered_lines(dice, edge_case_lines, make_line):
    """Build rows for one file of edge-case lines and three files of regular lines with sparse line numbers."""
    edge_case_rows = [
        ("odd.log", line_number, text)
        for line_number, text in enumerate(edge_case_lines, start=1)
    ]
    file_names = ["a b.log", "_hidden", "ü/[1].log"]
    return edge_case_rows + [
        (file_name, index * 7001, make_line(dice))
        for file_name in file_names
        for index in range(1, 80)
    ]


def _make_topic_records(dice):
    values = [*_RECORD_VALUES, *(text.encode() for text in _BEHAVIOR_LINES)]
    values += [_make_behavior_line(dice).encode() for _ in range(200)]
    start_offsets = {
        ("hotitems", 0): 0,
        ("hotitems", 1): -70,
        ("hotitems", 2): 2**62,
        ("hotitems", 3): 60,
        ("Hotitems", 0): 0,
    }
    rows = [
        (
            topic,
            partition,
            start_offset + step,
            _BASE_TIME + timedelta(minutes=step),
            None,
            dice.choice(values),
        )
        for (topic, partition), start_offset in start_offsets.items()
        for step in range(260)
        if dice.random() < 0.9
    ]
    return rows + dice.sample(rows, 60)


def _make_offset_commits():
    later = _BASE_TIME + timedelta(minutes=100)
    return [
        (1, "consumer", "hotitems", 0, 200, later),
        (2, "consumer", "hotitems", 0, 64, _BASE_TIME),
        (3, "consumer", "hotitems", 1, -1, _BASE_TIME),
        (4, "consumer", "hotitems", 2, 2**62 + 9, _BASE_TIME),
        (5, "consumer", "hotitems", 2, None, _BASE_TIME),
        (6, "consumer", "hotitems", 9, 5, _BASE_TIME),
        (7, "archiver", "hotitems", 3, 0, later + timedelta(hours=1)),
        (8, "consumer", "Hotitems", 0, 1000, later + timedelta(hours=1)),
    ]
