"""Generate synthetic sessions at any scale for smoke tests and load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, xxhash64

from sojourn.functions.draws import Draw
from sojourn.functions.times import (
    MICROS_PER_SECOND,
    add_minutes,
    time_bucket_index,
    to_micros,
)
from sojourn.schemas import LIST_LENGTHS, SESSION_MINUTES

# Synthetic user agents: a desktop and a mobile variant for each browser family.
AGENTS = (
    "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36",
    "Mozilla/5.0 (X11; Linux; rv:121.0) Firefox/121.0",
    "Mozilla/5.0 (Mobile; rv:121.0) Firefox/121.0",
    "Mozilla/5.0 (Macintosh) Version/17.0 Safari/605.1",
    "Mozilla/5.0 (iPhone) Version/17.0 Safari/604.1",
    "Opera/9.80 (Windows NT 6.1) Presto/2.12",
    "Opera/9.80 (Android) Presto/2.12",
    "Feedreader/3.1 (Linux)",
    "Shopapp/7.2 (Android 13)",
)
SECTIONS = ("catalog", "forum", "guides", "offers")
ACTIONS = ("cart", "checkout", "login", "logout", "pay", "scroll", "search", "view")


def _random_page(draw: Draw) -> Column:
    page_number = draw.branch("number").integer(1, 250)
    return format_string(
        "https://shop.example/%s/%d", draw.choice(SECTIONS), page_number
    )


def _random_action(draw: Draw) -> Column:
    return draw.choice(ACTIONS)


def generate_sessions(
    spark: SparkSession,
    year: int,
    count: int = 1000,
    users: int = 100,
    seed: int = 0,
    first_seq: int = 0,
) -> DataFrame:
    """Generate valid sessions starting in ``year``, deterministically from ``seq`` and ``seed``."""
    seq = col("seq")
    draw = Draw(xxhash64(seq, lit(seed)))
    start = draw.branch("start").timestamp(year)
    end = add_minutes(
        start, draw.branch("minutes").integer(*SESSION_MINUTES).cast("int")
    )
    inserted_at_seconds = time_bucket_index(to_micros(end), MICROS_PER_SECOND)
    return (
        spark.range(first_seq, first_seq + count)
        .toDF("seq")
        .select(
            seq,
            format_string("%08x%016x", inserted_at_seconds, seq).alias("object_id"),
            draw.branch("key").uuid(seq).alias("session_id"),
            draw.branch("user").integer(1, users).alias("user_id"),
            start.alias("start_time"),
            end.alias("end_time"),
            draw.branch("pages")
            .array(*LIST_LENGTHS, _random_page)
            .alias("pages_visited"),
            draw.branch("device").choice(AGENTS).alias("device"),
            draw.branch("actions")
            .array(*LIST_LENGTHS, _random_action)
            .alias("actions"),
        )
    )
