"""Dry runs of the batch jobs on the tables in an extract directory.

Each function runs the real job against a scratch warehouse and returns its output. The extract
itself is never modified.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sojourn import schemas
from sojourn.operators import staging
from sojourn.plans import (
    changes,
    maintenance,
    purge,
)
from sojourn.runtime import scratch_folder
from sojourn.sources import documents
from sojourn.sources.extracts import copy_replica_to_scratch, read_table
from sojourn.sources.warehouse import Warehouse


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first document per key intact and add its partition date, without validating it."""
    collection = read_table(spark, folder, "user_sessions")
    return staging.deduplicate_documents(staging.with_partition_date(collection))


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append the collection and then the change feed to one JSON collection, and read it back."""
    collection_path = scratch_folder(spark)
    for name in ("user_sessions", "session_changes"):
        df = read_table(spark, folder, name).drop("batch_no")
        documents.append_to_collection(
            df.withColumn("source_table", lit(name)), collection_path
        )
    schema = f"source_table string, {schemas.SESSIONS}"
    return documents.read_collection(spark, collection_path, schema=schema)


def batch_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each change feed batch would affect the replica."""
    return changes.build_batch_report(
        read_table(spark, folder, "session_changes"),
        read_table(spark, folder, "session_replica"),
    )


def session_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of each session, which upserts would otherwise overwrite."""
    change_feed = read_table(spark, folder, "session_changes")
    return changes.write_history(change_feed, Warehouse.scratch(spark)).read()


def repair_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the replica so each session has one row, in the correct month partition."""
    warehouse = copy_replica_to_scratch(spark, folder)
    maintenance.repair_replica(warehouse)
    repaired = warehouse.replica.read()
    return repaired.select(
        "session_id", "partition_month", "id", "partition_date", "data"
    )


def unpack_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Write the replica's payloads to a typed table."""
    replica = read_table(spark, folder, "session_replica")
    return maintenance.write_typed_sessions(replica, Warehouse.scratch(spark)).read()
