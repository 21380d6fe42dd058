"""Compare sketch estimates with exact results when user cardinality exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    floor,
    length,
    lit,
    make_dt_interval,
    xxhash64,
)

from sojourn.analytics import sketches, traffic
from sojourn.operators.dedup import clean_sessions, session_seconds
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collection,
    make_dataframe,
    replica,
    collect_tuples,
)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return edge-case rows plus four days of 30,000 sessions each, with partly overlapping users."""
    day = floor(col("id") / 30_000).cast("int")
    start = date_add(lit(date(2022, 1, 30)), day * day * 5).cast("timestamp_ntz")
    synthetic_df = spark.range(120_000).select(
        col("id").alias("seq"),
        concat(lit("many-"), "id").alias("session_id"),
        (col("id") - day * 12_000).alias("user_id"),
        start.alias("start_time"),
        (start + make_dt_interval(secs=xxhash64("id") % 5000)).alias("end_time"),
    )
    edge_case_df = collection(spark, *generate_edge_case_tables()["user_sessions"])
    return edge_case_df.unionByName(synthetic_df, allowMissingColumns=True)


def is_within_tolerance(estimate, exact, base=None):
    return abs(estimate - exact) <= 0.05 * (exact if base is None else base)


def test_stored_sketch_rollups_approximate_exact_period_summary(crowd, warehouse):
    daily_df = sketches.write_daily_sketches(crowd, warehouse).read()
    assert daily_df.agg(F.max(length("users"))).first()[0] < 200_000

    exact_by_period = {row[:2]: row for row in traffic.period_summary(crowd).collect()}
    rollups = sketches.roll_up_sketches(daily_df).collect()
    assert len(rollups) == len(exact_by_period)
    for row in rollups:
        expected = exact_by_period[row[:2]]
        assert (row.days_merged, row.total_sessions) == (
            expected.active_days,
            expected.total_sessions,
        )
        assert is_within_tolerance(row.approx_users, expected.unique_users)


def test_audience_overlap_is_within_tolerance_for_every_month_pair(crowd):
    users_by_month = defaultdict(set)
    for day, user in collect_tuples(
        clean_sessions(crowd, "user_id"), "start_date", "user_id"
    ):
        if user is not None:
            users_by_month[day.replace(day=1)].add(user)

    pairs = sorted(collect_tuples(sketches.audience_overlap(crowd)))
    assert [pair[:2] for pair in pairs] == list(combinations(sorted(users_by_month), 2))
    for a, b, union_size, intersection_size in pairs:
        exact_union_size = len(users_by_month[a] | users_by_month[b])
        assert (
            is_within_tolerance(union_size, exact_union_size)
            and 0 <= intersection_size <= union_size
        )
        assert is_within_tolerance(
            intersection_size,
            len(users_by_month[a] & users_by_month[b]),
            base=exact_union_size,
        )


def test_quantiles_are_observed_durations_within_rank_tolerance(crowd):
    durations_by_day = defaultdict(list)
    for day, seconds in collect_tuples(
        clean_sessions(crowd, session_seconds()), "start_date", "seconds"
    ):
        if seconds is not None:
            durations_by_day[day].append(float(seconds))

    daily_quantiles = collect_tuples(sketches.approx_duration_quantiles(crowd))
    assert len(daily_quantiles) == len(durations_by_day)
    for day, count, *quantiles in daily_quantiles:
        values = sorted(durations_by_day[day])
        tolerance = 0.005 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_heavy_hitters_at_or_above_threshold_in_long_tail(spark):
    counts = Counter({"dominant": 6000, "": 100, "just-enough": 100, "not-enough": 99})
    agents = [
        *counts.elements(),
        *(f"rare-{n}" for n in range(20_000 - counts.total())),
        None,
    ]
    df = make_dataframe(spark, [(agent,) for agent in agents], "device string")
    for partitioned_df in (df.coalesce(1), df.repartition(16)):
        assert_same_rows(
            collect_tuples(sketches.heavy_user_agents(partitioned_df)),
            [
                ("dominant", 6000, 20_000),
                ("", 100, 20_000),
                ("just-enough", 100, 20_000),
            ],
        )
