"""Generate an extract of edge-case rows. All data, including the malformed lines, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from sojourn.sources.extracts import TABLES
from tests.support import make_arrow_table

KEYS = [None, None, "", " ", "a", "a ", "A", "ключ", "\U0001f600", "～", "it's", 'q"\\']
USERS = [None, 0, -5, 2**63 - 1, -(2**63), *range(2, 14)]
PAGES = [None, "", "/", "/a", "/A", "/a ", "/b", "/c", "/d", "/é", "/\U0001f600", "/～"]
ACTIONS = [
    None,
    "",
    "view",
    " VIEW ",
    "cart",
    "checkout",
    "chec\N{KELVIN SIGN}out",
    "pay",
    "\tpay",
]
AGENTS = [
    None,
    "",
    "null",
    "[1, 2]",
    "Opera Safari Firefox",
    "mobile android iphone chrome",
    "iPhone CriOS Safari",
    "Android Chrome Safari",
    'Opera Mobile "quoted"\n端末',
]
PARTITION_LABELS = [
    "backup",
    "Backup",
    "old_02",
    "2024_13",
    "copy_2024_3",
    "007",
    "",
    "a/b=c d%20*",
    "ü",
]
DURATIONS_SECONDS = [
    None,
    0,
    -90,
    1e-6,
    59.999999,
    60,
    600,
    1800,
    3600,
    7200,
    7200.000001,
    3 * 86400,
]

# Timestamps near month and year boundaries, and within both New York DST transitions.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 17, 12),
    datetime(2024, 10, 1, 8),
    datetime(2024, 11, 3, 1, 30),
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S+09:00",
    " %m/%d/%Y %H:%M ",
    "%b %d, %Y",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2024",
    "10:30",
    "2024-02-30",
    20240131,
    True,
    {"$date": 1},
]
MALFORMED_LINES = [
    None,
    "",
    "[1,2]",
    "null",
    '{"session_id":"a"',
    '{"session_id":"a"} x',
    "{'a':1}",
]


def _random_list(rng, items):
    return (
        None
        if rng.random() < 0.1
        else rng.choices(items, k=rng.choice([0, 1, 2, 3, 5, 9]))
    )


def _random_session(rng):
    """Generate a skewed session: a third of sessions share one key, and a third share one user."""
    start = rng.choice(TIMESTAMPS) + timedelta(
        minutes=rng.choice([0, 0, 30, 31, 60, 1440, 2880])
    )
    seconds = rng.choice(DURATIONS_SECONDS)
    inserted_at = int((start - datetime(1970, 1, 1)).total_seconds()) + rng.choice(
        [-9, 90000, 90001]
    )
    return {
        "object_id": rng.choice(
            [None, "xyz", f"{inserted_at:08X}{0:016}", f"{inserted_at:08x}{1:016}"]
        ),
        "session_id": rng.choice(
            ["hot", "hot", rng.choice(KEYS), *[f"s{rng.randrange(150)}"] * 3]
        ),
        "user_id": rng.choice([1, rng.choice(USERS), rng.choice(USERS)]),
        "start_time": None if rng.random() < 0.1 else start,
        "end_time": None if seconds is None else start + timedelta(seconds=seconds),
        "pages_visited": (
            _random_list(rng, PAGES)
            if rng.random() < 0.9
            else [f"/{rng.random()}", "/"]
        ),
        "device": rng.choice(AGENTS),
        "actions": _random_list(rng, ACTIONS),
    }


def _random_document(rng):
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_LINES)
    document = _random_session(rng)
    for name in ("start_time", "end_time"):
        is_parseable = document[name] and rng.random() < 0.85
        fmt = rng.choice(TIMESTAMP_FORMATS)
        document[name] = (
            document[name].strftime(fmt)
            if is_parseable
            else rng.choice(INVALID_TIMESTAMPS)
        )
    object_id = document.pop("object_id")
    document["_id"] = rng.choice(
        [object_id, {"$oid": "5f"}, {"$oid": "5f", "x": 1}, 12]
    )
    document["user_id"] = rng.choice([document["user_id"], 7, "7", 7.0, "", False])
    document["session_id"] = rng.choice([1, "1", *[document["session_id"]] * 10])
    document["actions"] = rng.choice(
        [document["actions"], '["view"]', [1, [2], {"b": 1, "a": 2}]]
    )
    document |= rng.choice(
        [{}, {"partition_date": "1999-01-01"}, {"client": {"device": "iPhone"}}]
    )
    members = [member for member in document.items() if rng.random() < 0.95]
    rng.shuffle(members)
    return json.dumps(
        dict(members), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_replica_rows(rng):
    for row_id in range(-3, 600, 3):
        session = _random_session(rng)
        day = (session["start_time"] or TIMESTAMPS[0]).date()
        label = rng.choice(
            [rng.choice(PARTITION_LABELS), "2024_01", *[f"{day:%Y_%m}"] * 4]
        )
        row = (
            row_id,
            session["session_id"] or "",
            day,
            _random_document(rng) or "",
            label,
        )
        yield from [row] * rng.choice([1, 1, 1, 1, 3])


def _generate_changes(rng):
    for seq in range(240):
        row = {
            "seq": seq,
            "batch_no": rng.choice([-1, 0, 2, 7]),
            **_random_session(rng),
        }
        yield from [row] * rng.choice([1, 2])


def generate_edge_case_tables(seed=3):
    rng = random.Random(seed)
    sequence_numbers = rng.sample(range(-(2**45), 2**45), 400)
    return {
        "user_sessions": [
            {"seq": seq, **_random_session(rng)} for seq in sequence_numbers
        ],
        "session_docs": [(seq, _random_document(rng)) for seq in sequence_numbers],
        "session_changes": list(_generate_changes(rng)),
        "session_replica": list(_generate_replica_rows(rng)),
        "prior_daily_mart": [
            (date(2020, 1, 1), 5, None, 1.5),
            (date(2024, 2, 29), None, 1, None),
        ],
        "prior_device_mart": [
            ("Mobile ", "Chrome", 4),
            ("Desktop", "Other", None),
            ("", "", 1),
        ],
    }


def write_extract(output_dir, tables):
    """Write every extract table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
