"""Fit models to the tables in an extract folder, logging and persisting any evaluation scores."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.models import (
    agent_families,
    automation,
    forecast,
    next_page,
    recommendations,
    returns,
    segments,
    session_length,
)
from sojourn.sources.extracts import read_table


def estimate_missing_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each session's duration to impute missing end times."""
    collection = read_table(spark, folder, "user_sessions")
    return session_length.estimate_durations(collection).reported("session length")


def forecast_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the daily session count four weeks ahead, with a backtest."""
    collection = read_table(spark, folder, "user_sessions")
    return forecast.forecast_daily_sessions(collection).reported("daily forecast")


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    collection = read_table(spark, folder, "user_sessions")
    return segments.segment_users(collection).reported("user segments")


def predict_user_return(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each known user's probability of returning within four weeks."""
    collection = read_table(spark, folder, "user_sessions")
    return returns.predict_user_return(collection).reported("user return")


def predict_next_page(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next page of recent sessions from historical navigation."""
    collection = read_table(spark, folder, "user_sessions")
    return next_page.predict_next_page(collection).reported("next page")


def recommend_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unseen pages to each user."""
    collection = read_table(spark, folder, "user_sessions")
    return recommendations.recommend_pages(collection).reported("page recommendations")


def detect_automated_users(spark: SparkSession, folder: str) -> DataFrame:
    """Flag users whose hourly activity, session durations and navigation look automated."""
    return automation.detect_automated_users(read_table(spark, folder, "user_sessions"))


def human_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise sessions by day, excluding automated users."""
    return automation.human_daily_summary(read_table(spark, folder, "user_sessions"))


def discover_agent_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the replica's user agents with unknown browsers into client families."""
    return agent_families.discover_agent_families(
        read_table(spark, folder, "session_replica")
    )
