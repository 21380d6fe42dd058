"""Entry points that run the analytics reports on the tables in an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.analytics import (
    audience,
    durations,
    navigation,
    page_graph,
    page_sets,
    sketches,
    traffic,
    users,
)
from sojourn.sources.extracts import read_table
from sojourn.sources.warehouse import Warehouse


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise sessions, distinct users and mean duration per week, month and year."""
    return traffic.period_summary(read_table(spark, folder, "user_sessions"))


def device_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise sessions by month, device type and browser, with every subtotal."""
    return traffic.device_cube(read_table(spark, folder, "user_sessions"))


def browser_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Track each browser's share of sessions from month to month."""
    return traffic.browser_share_trend(read_table(spark, folder, "user_sessions"))


def daily_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days whose session count is far above or below the baseline for that weekday."""
    return traffic.traffic_anomalies(read_table(spark, folder, "user_sessions"))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and monthly active users for every date."""
    return audience.rolling_active_users(read_table(spark, folder, "user_sessions"))


def user_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    return audience.user_lifecycle(read_table(spark, folder, "user_sessions"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return audience.cohort_retention(read_table(spark, folder, "user_sessions"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each user's sessions, active days, distinct pages and most used browser."""
    return users.user_profiles(read_table(spark, folder, "user_sessions"))


def top_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """List each month's top ten users by session count, to help detect shared accounts."""
    return users.top_users_by_month(read_table(spark, folder, "user_sessions"))


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each user's overlapping or closely spaced sessions into visits."""
    return users.user_visits(read_table(spark, folder, "user_sessions"))


def device_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count device type and browser transitions between users' consecutive sessions."""
    return users.device_switches(read_table(spark, folder, "user_sessions"))


def linked_users(spark: SparkSession, folder: str) -> DataFrame:
    """Group the user ids that share sessions and so inflate distinct-user counts."""
    return users.linked_users(read_table(spark, folder, "user_sessions"))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact session duration percentiles per month and device type."""
    return durations.duration_percentiles(read_table(spark, folder, "user_sessions"))


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak number of concurrent sessions per day."""
    return durations.peak_concurrency(read_table(spark, folder, "user_sessions"))


def hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate session time to the clock hours each session overlaps."""
    return durations.hourly_load(read_table(spark, folder, "user_sessions"))


def page_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count views, sessions, users, entries, exits and bounces per page."""
    return navigation.page_stats(read_table(spark, folder, "user_sessions"))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct transitions between different pages."""
    return navigation.page_transitions(read_table(spark, folder, "user_sessions"))


def top_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the twenty most common routes through the site per device type."""
    return navigation.top_paths(read_table(spark, folder, "user_sessions"))


def action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Measure purchase funnel conversion, from view to payment, per device type."""
    return navigation.action_funnel(read_table(spark, folder, "user_sessions"))


def frequent_page_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs and triples of pages that frequently occur in the same session."""
    return page_sets.frequent_page_sets(read_table(spark, folder, "user_sessions"))


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score pages by PageRank over the navigation graph."""
    return page_graph.page_rank(read_table(spark, folder, "user_sessions"))


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from the top entry page."""
    return page_graph.click_depth(read_table(spark, folder, "user_sessions"))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per day."""
    return sketches.approx_duration_quantiles(
        read_table(spark, folder, "user_sessions")
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the user overlap for each pair of months."""
    return sketches.audience_overlap(read_table(spark, folder, "user_sessions"))


def heavy_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter user agents in raw traffic without counting every distinct agent."""
    return sketches.heavy_user_agents(read_table(spark, folder, "user_sessions"))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cheaper daily mart from the replica, with estimated distinct users."""
    return sketches.approx_daily_users(read_table(spark, folder, "session_replica"))


def user_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily user sketches and roll them up into weekly, monthly and yearly estimates."""
    collection = read_table(spark, folder, "user_sessions")
    sketch_table = sketches.write_daily_sketches(collection, Warehouse.scratch(spark))
    return sketches.roll_up_sketches(sketch_table.read())
