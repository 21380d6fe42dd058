"""Run the data quality checks on the tables in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.quality import export_checks, replica_checks, source_checks
from sojourn.sources.extracts import read_table
from sojourn.sources.warehouse import Warehouse


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List the replica's month partitions."""
    return replica_checks.list_partitions(read_table(spark, folder, "session_replica"))


def cross_month_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions stored in more than one month partition."""
    return replica_checks.cross_month_sessions(
        read_table(spark, folder, "session_replica")
    )


def invalid_payload_times(spark: SparkSession, folder: str) -> DataFrame:
    """List payload timestamps that would fail the daily mart build in strict mode."""
    return replica_checks.invalid_payload_times(
        read_table(spark, folder, "session_replica")
    )


def reconcile_source_replica(spark: SparkSession, folder: str) -> DataFrame:
    """List sessions that differ between the source and the replica."""
    return replica_checks.reconcile(
        read_table(spark, folder, "user_sessions"),
        read_table(spark, folder, "session_replica"),
    )


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored daily mart with the replica by date."""
    return replica_checks.mart_drift(
        read_table(spark, folder, "session_replica"),
        read_table(spark, folder, "prior_daily_mart"),
    )


def device_mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored device mart with the replica by device type and browser."""
    return replica_checks.device_mart_drift(
        read_table(spark, folder, "session_replica"),
        read_table(spark, folder, "prior_device_mart"),
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the export lines that replication would keep and drop, without writing anything."""
    return export_checks.stage_counts(read_table(spark, folder, "session_docs"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export's mixed-format time values into timezone-naive timestamps."""
    return export_checks.parse_timestamps(read_table(spark, folder, "session_docs"))


def rejected_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List exported sessions that replication rejects for a missing or invalid date."""
    return export_checks.rejected_dates(read_table(spark, folder, "session_docs"))


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the export's fields and their JSON types."""
    return export_checks.profile_fields(read_table(spark, folder, "session_docs"))


def session_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that violate each session validation rule."""
    return source_checks.count_rule_violations(
        read_table(spark, folder, "user_sessions")
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish exact duplicates from duplicate keys with conflicting values."""
    return source_checks.duplicate_conflicts(read_table(spark, folder, "user_sessions"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per day, the sessions that arrived too late for the nightly marts."""
    return source_checks.late_arrivals(read_table(spark, folder, "user_sessions"))
