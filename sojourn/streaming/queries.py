"""Trial runs of the streaming jobs against the tables in an extract folder.

Each query replays a table through the production job in chunks, restarting the job between chunks,
and returns the output written to a scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sojourn.sources.extracts import copy_replica_to_scratch, read_table
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming import activity, intake, replication
from sojourn.streaming.runner import backfill


def stream_document_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the exported JSON lines into the accepted and quarantine tables."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_table(spark, folder, "session_docs")
    backfill(lines_df, intake.follow_export, warehouse, file_format="json")
    return intake.outcomes(warehouse)


def stream_device_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the collection into traffic metrics per five-minute window and device type."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        read_table(spark, folder, "user_sessions"),
        activity.follow_device_windows,
        warehouse,
    )
    return activity.windows_table(warehouse).read()


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the collection into running totals per user."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        read_table(spark, folder, "user_sessions"),
        activity.follow_user_activity,
        warehouse,
    )
    return activity.user_activity(warehouse)
