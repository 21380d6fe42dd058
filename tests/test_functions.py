from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from sojourn.functions.agents import browser, device_type
from sojourn.functions.months import (
    is_misplaced,
    month_label,
    parse_month_label,
    table_prefix,
)
from sojourn.functions.paths import collapse_runs, page_path, steps
from sojourn.functions.times import (
    add_minutes,
    duration_seconds,
    floor_minutes,
    from_micros,
    parse_timestamp,
    time_bucket_index,
    to_micros,
)
from tests.support import at, make_dataframe, settings, collect_tuples

VALID_TIMESTAMPS = {
    "2024-01-31T23:30:00Z": "2024-01-31 23:30",
    "2024-01-31T23:30:00-05:00": "2024-01-31 23:30",
    "2024-1-5 7:08:09.1234569+23:00": "2024-01-05 07:08:09.123456",
    "  2024-03-10 02:30 ": "2024-03-10 02:30",
    "2024-02-29": "2024-02-29",
    "1582-10-10": "1582-10-10",
    "2024/3/5": "2024-03-05",
    "03/04/2024 10:00": "2024-03-04 10:00",
    "13/04/2024": "2024-04-13",
    "20240131 0:00:01": "2024-01-31 00:00:01",
    "March 5, 2024": "2024-03-05",
    "sEPTEMBER 30, 2024 9:15": "2024-09-30 09:15",
    "Mar 5, 2024": "2024-03-05",
    "5 dec 2024 10:00:30": "2024-12-05 10:00:30",
}
INVALID_TIMESTAMPS = [
    *(None, "", " ", "2024", "2024-03", "10:30", "not a date", "today", "1706743800"),
    *("2024-02-30", "2023-02-29", "0000-01-01", "13/13/2024", "31/04/2024", "20241301"),
    *("2024-01-01 24:00", "2024-01-01 10:60", "2024-01-01 10:00:60", "2024-01-01 10"),
    *(
        "2024-01-01Z",
        "2024-01-01 10:00Z",
        "2024-01-01T",
        "2024/1/1T10:00",
        "2024/1/1 1:00:00.5",
    ),
    *("2024-01-01\n", "\t2024-01-01", "Sept 5, 2024", "5 March 2024", "２０２４-01-01"),
]


def evaluate_expression(spark, values, data_type, expression):
    df = make_dataframe(spark, enumerate(values), f"n int, value {data_type}")
    return [
        result
        for _, result in sorted(collect_tuples(df, "n", expression(F.col("value"))))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_returns_wall_clock_time_or_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS], "string", parse_timestamp
        )
    assert parsed == [
        *map(at, VALID_TIMESTAMPS.values()),
        *[None] * len(INVALID_TIMESTAMPS),
    ]


def test_parse_timestamp_accepts_custom_patterns(spark):
    patterns = [r"(?<day>\d\d)\.(?<month>\d\d)\.(?<year>\d{4})"]
    parsed = evaluate_expression(
        spark, ["05.03.2024"], "string", lambda text: parse_timestamp(text, patterns)
    )
    assert parsed == [at("2024-03-05")]


def test_timestamp_arithmetic_ignores_dst_transition(spark):
    start = at("2024-03-10 01:59:59.750")
    end = at("2024-03-10 03:04:00")
    df = make_dataframe(spark, [(start, end)], "a timestamp_ntz, b timestamp_ntz")
    durations = duration_seconds(df.a, df.b), duration_seconds(df.b, df.a)
    assert collect_tuples(df, *durations) == [(Decimal("3840.25"), Decimal("-3840.25"))]
    timestamps = add_minutes(df.a, 30), floor_minutes(df.b, 5)
    assert collect_tuples(df, *timestamps) == [
        (at("2024-03-10 02:29:59.750"), at("2024-03-10 03:00"))
    ]


def test_epoch_micros_round_trip_and_bucketing(spark):
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("1970-01-01"),
        at("9999-12-31 23:59:59.999999"),
    ]
    assert evaluate_expression(spark, timestamps, "timestamp_ntz", to_micros) == [
        -1,
        0,
        253402300799999999,
    ]
    assert (
        evaluate_expression(
            spark, timestamps, "timestamp_ntz", lambda t: from_micros(to_micros(t))
        )
        == timestamps
    )
    buckets = evaluate_expression(
        spark, [-11, -1, 0, 10], "bigint", lambda micros: time_bucket_index(micros, 10)
    )
    assert buckets == [-2, -1, 0, 1]


def test_user_agent_classification_follows_priority_and_is_case_sensitive(spark):
    cases = {
        "Chrome/120 Safari/537 OPR/106": ["Desktop", "Chrome"],
        "(Android 14) Safari/537 Chrome/120": ["Mobile", "Chrome"],
        "(Mobile) Firefox/121": ["Mobile", "Firefox"],
        "(iPhone) CriOS/120 Safari/604": ["Mobile", "Safari"],
        "(iPad) Safari/604": ["Desktop", "Safari"],
        "Opera/9.80": ["Desktop", "Opera"],
        "Opera Safari Firefox": ["Desktop", "Firefox"],
        "mobile android iphone chrome": ["Desktop", "Other"],
        "": ["Desktop", "Other"],
        None: ["Desktop", "Other"],
    }
    actual = evaluate_expression(
        spark, cases, "string", lambda col: array(device_type(col), browser(col))
    )
    assert actual == list(cases.values())


def test_parse_month_label_requires_two_trailing_numbers(spark):
    valid_labels = {
        "2024_03": [2024, 3],
        "copy_2024_3": [2024, 3],
        "2024_13": [2024, 13],
    }
    invalid_labels = [
        "backup",
        "old_02",
        "x2024_03",
        "2024_03\n",
        "2024_+3",
        "1234567890_1",
        "",
    ]
    labels = [*valid_labels, *invalid_labels]
    actual = evaluate_expression(
        spark, labels, "string", lambda label: array(*parse_month_label(label))
    )
    assert actual == [*valid_labels.values(), *[[None, None]] * len(invalid_labels)]


def test_month_labels_and_partition_mismatch_detection(spark):
    day = date(2024, 3, 31)
    assert evaluate_expression(spark, [day], "date", month_label) == ["2024_03"]
    labels = ["2024_03", "copy_2024_3", "2023_03", "2024_13", "backup"]
    misplaced = evaluate_expression(
        spark, labels, "string", lambda label: is_misplaced(label, lit(day))
    )
    assert misplaced == [False, False, True, True, None]
    assert table_prefix("UserSessions") == "rep_usersessions_"


def test_page_path_steps_and_collapse_runs(spark):
    pages = [None, [], [None, ""], ["a", None, "a", "", "b", "a"]]

    def evaluate_on_paths(expression):
        return evaluate_expression(
            spark, pages, "array<string>", lambda col: expression(page_path(col))
        )

    assert evaluate_on_paths(lambda path: path) == [[], [], [], ["a", "a", "b", "a"]]
    assert evaluate_on_paths(steps) == [
        [],
        [],
        [],
        [("a", "a"), ("a", "b"), ("b", "a")],
    ]
    assert evaluate_on_paths(collapse_runs) == [[], [], [], ["a", "b", "a"]]
