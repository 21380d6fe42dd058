"""Aggregate expressions shared by all session summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)


def session_measures(session_count: Column | None = None) -> list[Column]:
    """Aggregate session count, distinct users and mean duration from ``user_id`` and ``seconds``.

    Unlike ``avg``, the mean includes sessions with a null duration in its denominator. For
    pre-aggregated input, pass the number of sessions per row as ``session_count``.
    """
    total = count("*") if session_count is None else F.sum(session_count)
    return [
        total.alias("total_sessions"),
        count_distinct("user_id").alias("unique_users"),
        try_divide(F.sum("seconds").cast("double"), total).alias(
            "avg_duration_seconds"
        ),
    ]


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
