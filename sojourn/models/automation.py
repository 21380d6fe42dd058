"""Flag users whose behaviour looks automated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    when,
)

from sojourn.functions.measures import session_measures
from sojourn.functions.paths import length
from sojourn.operators.dedup import clean_sessions, session_seconds
from sojourn.operators.joins import join_lookup
from sojourn.runtime import materialise

_CRAWLER_AGENT = r"(?i)bot\b|crawl|spider|headless"

# Humans sleep, so their least active eight hours contain far less than a third of their sessions.
_QUIET_HOURS = 8
_MAX_QUIET_SHARE = 0.15

# With fewer sessions than hours in a day, activity can look evenly distributed by chance.
_MIN_SESSIONS_FOR_HOURLY_SIGNAL = 24

# Human session durations vary. They count as uniform if the p75 / p25 ratio is below this value.
_MIN_DURATION_RATIO = 1.2

# Humans need time to read, so their median time per page should be at least this long.
_MIN_SECONDS_PER_PAGE = 20


def detect_automated_users(collection: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Return one row per user with their automation ``signals`` and the supporting metrics.

    The signals are around-the-clock activity, uniform session durations and rapid navigation.
    A user with at least ``min_sessions`` sessions is flagged ``is_automated`` by rapid navigation,
    or by the first two signals together. Either of those alone could indicate a shared account or
    a user with a regular routine. User agents can be spoofed, so they do not affect the flag;
    ``crawler_agent_share`` is included for validation.
    """
    return _classify_users(_extract_session_features(collection), min_sessions)


def _extract_session_features(collection: DataFrame) -> DataFrame:
    return clean_sessions(
        collection,
        "user_id",
        session_seconds(),
        length(col("pages_visited")).alias("pages"),
        col("device").rlike(_CRAWLER_AGENT).alias("declares_crawler"),
    ).drop("session_id", "seq")


def _classify_users(session_features: DataFrame, min_sessions: int) -> DataFrame:
    positive_seconds = when(col("seconds") > 0, col("seconds").cast("double"))
    sessions = session_features.filter(isnotnull("user_id")).withColumns(
        {"seconds": positive_seconds, "hour": hour("start_time")}
    )
    total = count("*")
    quartiles = percentile_approx("seconds", [0.25, 0.75], 200)
    seconds_per_page = percentile_approx(try_divide("seconds", "pages"), 0.5, 200)
    users = sessions.groupBy("user_id").agg(
        total.alias("total_sessions"),
        (_sessions_in_quietest_hours() / total).alias("quiet_hours_share"),
        (quartiles[1] / quartiles[0]).alias("length_ratio"),
        seconds_per_page.alias("seconds_per_page"),
        (count_if("declares_crawler") / total).alias("crawler_agent_share"),
    )
    session_count = col("total_sessions")
    is_always_active = (col("quiet_hours_share") > _MAX_QUIET_SHARE) & (
        session_count >= _MIN_SESSIONS_FOR_HOURLY_SIGNAL
    )
    is_uniform = col("length_ratio") < _MIN_DURATION_RATIO
    is_rapid = col("seconds_per_page") < _MIN_SECONDS_PER_PAGE
    signals = {
        "around_the_clock": is_always_active,
        "uniform_length": is_uniform,
        "rapid_navigation": is_rapid,
    }
    is_automated = (session_count >= min_sessions) & (
        is_rapid | (is_always_active & is_uniform)
    )
    return users.withColumns(
        {
            "signals": array_compact(
                array(*(when(signals[name], name) for name in signals))
            ),
            "is_automated": is_automated.eqNullSafe(True),
        }
    )


def _sessions_in_quietest_hours() -> Column:
    """Return the lowest session count of any ``_QUIET_HOURS`` window starting at an even hour."""
    hour_offsets = (
        pmod(col("hour") - start_hour, lit(24)) for start_hour in range(0, 24, 2)
    )
    return least(*(count_if(offset < _QUIET_HOURS) for offset in hour_offsets))


def human_daily_summary(collection: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Compute the daily mart's measures without automated users, and count the excluded sessions."""
    sessions = materialise(_extract_session_features(collection))
    automated_users = _classify_users(sessions, min_sessions).filter("is_automated")
    is_human = isnull("is_automated")
    return (
        join_lookup(
            sessions,
            automated_users.select("user_id", "is_automated"),
            "user_id",
            "left",
        )
        .withColumns(
            {name: when(is_human, col(name)) for name in ("user_id", "seconds")}
        )
        .groupBy(col("start_date").alias("summary_date"))
        .agg(
            *session_measures(is_human.cast("int")),
            count("is_automated").alias("automated_sessions"),
        )
    )
