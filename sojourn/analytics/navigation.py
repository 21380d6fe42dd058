"""Clickstream analysis: page views, transitions, routes and the action funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    get,
    isnotnull,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from sojourn.functions.agents import device_type
from sojourn.functions.measures import sum_where
from sojourn.functions.paths import collapse_runs, page_path, is_run_start, steps
from sojourn.functions.text import ascii_lower
from sojourn.operators.dedup import clean_sessions
from sojourn.operators.joins import join_lookup
from sojourn.operators.ordering import top_per_group

PURCHASE_FUNNEL = ("view", "cart", "checkout", "pay")


def session_paths(collection: DataFrame, *columns: Column | str) -> DataFrame:
    """Return cleaned sessions with a ``path`` column of visited pages."""
    sessions = clean_sessions(collection, "pages_visited", *columns)
    return sessions.withColumn("path", page_path(col("pages_visited"))).drop(
        "pages_visited"
    )


def _explode_with_first_flag(sessions: DataFrame, items: Column | str) -> DataFrame:
    """Explode an array into ``item`` rows, setting ``is_first`` once per session and distinct item.

    Counting the flagged rows gives session counts without the shuffle of a distinct count.
    """
    return (
        sessions.withColumn("_sorted", sort_array(items))
        .select("*", posexplode_outer("_sorted").alias("_index", "item"))
        .filter(isnotnull("_index"))
        .withColumn("is_first", is_run_start(col("_sorted"), col("_index")))
    )


def page_stats(collection: DataFrame) -> DataFrame:
    """Count views, sessions, users, entries, exits and bounces per page."""
    url, is_first = col("item"), col("is_first")
    return (
        _explode_with_first_flag(session_paths(collection, "user_id"), "path")
        .groupBy(url.alias("url"))
        .agg(
            count("*").alias("page_views"),
            count_if(is_first).alias("total_sessions"),
            count_distinct("user_id").alias("unique_users"),
            count_if(is_first & (url == element_at("path", 1))).alias("entries"),
            count_if(is_first & (url == element_at("path", -1))).alias("exits"),
            count_if(size("path") == 1).alias("bounces"),
        )
    )


def page_transitions(collection: DataFrame) -> DataFrame:
    """Compute counts and probabilities of direct transitions between different pages."""
    transitions = (
        _explode_with_first_flag(session_paths(collection), steps(col("path")))
        .groupBy("item.from_url", "item.to_url")
        .agg(
            count("*").alias("transitions"),
            count_if("is_first").alias("total_sessions"),
        )
    )
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (col("transitions") / col("leaving")).alias("probability")
    return join_lookup(transitions, outgoing_totals, "from_url").select(
        *transitions.columns, probability
    )


def top_paths(collection: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most common routes (paths with page reloads removed) per device type."""
    routes = (
        session_paths(collection, device_type())
        .groupBy("device_type", collapse_runs(col("path")).alias("route"))
        .agg(count("*").alias("total_sessions"))
        .filter(size("route") > 0)
    )
    totals = routes.groupBy("device_type").agg(F.sum("total_sessions").alias("counted"))
    top_routes = top_per_group(
        routes, ["device_type"], [desc("total_sessions"), "route"], limit, "route_rank"
    )
    share = col("total_sessions") / col("counted")
    return top_routes.join(totals, "device_type").select(
        "device_type", "route_rank", "route", "total_sessions", share.alias("share")
    )


def _normalize_action(action: Column) -> Column:
    return ascii_lower(trim(action))


def funnel_depth(actions: Column, funnel: Sequence[str]) -> Column:
    """Count the funnel steps that ``actions`` completes in order, ignoring ASCII case."""
    funnel_steps = array(*(_normalize_action(lit(step)) for step in funnel))

    def advance_depth(depth: Column, action: Column) -> Column:
        return when(
            _normalize_action(action) == get(funnel_steps, depth), depth + 1
        ).otherwise(depth)

    return zeroifnull(aggregate(actions, lit(0), advance_depth))


def action_funnel(
    collection: DataFrame, funnel: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Compute session counts, user counts and conversion rates per device type and funnel step."""
    depths = clean_sessions(
        collection,
        "user_id",
        device_type(),
        funnel_depth(col("actions"), funnel).alias("depth"),
    )
    # Every session reaches step 0, which only provides the denominator for the first conversion.
    all_steps = posexplode(lit(["", *funnel])).alias("step_no", "step_name")
    reaches_step = col("depth") >= col("step_no")
    previous_step_sessions = lag("total_sessions").over(
        Window.partitionBy("device_type").orderBy("step_no")
    )
    return (
        depths.groupBy("device_type", "user_id", "depth")
        .count()
        .select("*", all_steps)
        .groupBy("device_type", "step_no", "step_name")
        .agg(
            sum_where(reaches_step, "count").alias("total_sessions"),
            count_distinct(when(reaches_step, col("user_id"))).alias("unique_users"),
        )
        .withColumn("conversion", try_divide("total_sessions", previous_step_sessions))
        .filter(col("step_no") > 0)
    )
