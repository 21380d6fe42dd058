"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, when, xxhash64

from sojourn.analytics import navigation, sketches, traffic, users
from sojourn.models import automation
from sojourn.operators import joins
from sojourn.operators.dedup import clean_sessions
from sojourn.operators.joins import join_lookup
from sojourn.quality import export_checks
from sojourn.sources.extracts import read_table
from sojourn.streaming.activity import build_affected_ranges_filter
from tests.support import (
    at,
    executed_plan,
    make_dataframe,
    settings,
    measure_rows_shuffled_and_written,
)

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def table(spark, sample_extract):
    return lambda name: read_table(spark, sample_extract, name)


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    return spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("v"))


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def count_shuffles(plan):
    return len(re.findall(r"[-+] Exchange ", plan))


def test_deduplication_partially_aggregates_before_single_shuffle(table):
    plan = executed_plan(clean_sessions(table("user_sessions"), "user_id"))
    assert count_shuffles(plan) == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )
    assert get_scanned_columns(plan) == [{"seq", "session_id", "start_time", "user_id"}]
    assert "PushedFilters: [IsNotNull(session_id)]" in plan


def test_field_filters_do_not_reparse_json(table):
    plan = executed_plan(export_checks.rejected_dates(table("session_docs")))
    assert not any(
        "Filter" in line and "from_json" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("report", [users.top_users_by_month, navigation.top_paths])
def test_top_n_reports_apply_partial_limit_before_shuffle(table, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(report(table("user_sessions")))
    )


@pytest.mark.parametrize(
    "report",
    [
        users.user_profiles,
        users.top_users_by_month,
        navigation.page_transitions,
        navigation.top_paths,
        traffic.device_cube,
    ],
)
def test_multi_branch_reports_scan_source_once(table, report):
    plan = executed_plan(report(table("user_sessions")))
    assert plan.count("user_sessions.parquet") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_against_aggregate_uses_skew_join(spark, skewed, how):
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key", how)
        assert "skew=true" in executed_plan(joined_df.groupBy("key").max("v", "count"))


def test_filtering_superseded_rows_uses_skew_join_for_hot_key(spark, skewed, warehouse):
    table = warehouse.table("skewed", skewed.schema, key=["key"])
    table.append(skewed)
    table.correct(spark.range(-1, 999).selectExpr("id AS key", "0L AS v"), {"": 1000})
    with settings(spark, LARGE_INPUT_SETTINGS), mock.patch.object(
        joins, "_MAX_BROADCAST_KEYS", 0
    ):
        assert "skew=true" in executed_plan(table.read())


def test_read_keys_shuffles_only_corrections_for_requested_keys(spark, warehouse):
    table = warehouse.table("totals", "id long", key=["id"])
    for _ in range(2):
        table.correct(spark.range(1000), {"": 1000})
    result_df = table.read_keys(spark.range(3), 3)
    assert (
        measure_rows_shuffled_and_written(spark, result_df.collect)[0] <= 6
        and result_df.count() == 3
    )


def test_deduplicating_narrow_rows_uses_hash_aggregate_without_sort(table):
    plan = executed_plan(clean_sessions(table("user_sessions"), "user_id"))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_human_summary_scans_source_once(table):
    with mock.patch.object(
        automation, "materialise", wraps=automation.materialise
    ) as materialise_spy:
        summary_df = automation.human_daily_summary(table("user_sessions"))
    plans = executed_plan(materialise_spy.call_args.args[0]) + executed_plan(summary_df)
    assert plans.count("user_sessions.parquet") == 1


def test_heavy_user_agents_preserves_scan_parallelism(table):
    original_materialise = sketches.materialise_with_totals
    with mock.patch.object(
        sketches, "materialise_with_totals", wraps=original_materialise
    ) as materialise_spy:
        sketches.heavy_user_agents(table("user_sessions"))
    plan = executed_plan(materialise_spy.call_args.args[0])
    assert "Coalesce " not in plan and "SinglePartition" not in plan


def test_affected_ranges_filter_is_pushed_down_to_scan(spark, warehouse):
    window_starts = [(at("2024-01-01"),), (at("2024-03-10 02:30"),)]
    affected_df = make_dataframe(spark, window_starts, "window_start timestamp_ntz")
    table = warehouse.table("windows", affected_df.schema)
    table.append(
        affected_df.union(
            make_dataframe(spark, [(at("2024-02-01"),)], affected_df.schema.toDDL())
        )
    )
    result_df = table.read().filter(build_affected_ranges_filter(affected_df))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(window_start", executed_plan(result_df)
    )
    assert result_df.count() == 2
