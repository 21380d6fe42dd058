"""Read query inputs from an extract: a directory with one Parquet dataset per table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sojourn import schemas
from sojourn.runtime import empty_dataframe
from sojourn.sources.files import Location
from sojourn.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = {
    "user_sessions": schemas.SESSIONS,
    "session_docs": schemas.LINES,
    "session_changes": schemas.CHANGES,
    "session_replica": schemas.REPLICA,
    "prior_daily_mart": schemas.DAILY_MART,
    "prior_device_mart": schemas.DEVICE_MART,
}

# Jobs create these tables on their first run, so a missing one is treated as empty.
_JOB_OUTPUT_TABLES = ("session_replica", "prior_daily_mart", "prior_device_mart")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    location = Location(spark, folder) / f"{name}.parquet"
    if name in _JOB_OUTPUT_TABLES and not location.exists():
        log.warning("%s does not exist and counts as empty", location.path)
        return empty_dataframe(spark, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(location.path)


def copy_replica_to_scratch(spark: SparkSession, folder: str) -> Warehouse:
    """Return a scratch warehouse with a copy of the extract's replica, for jobs that modify it."""
    warehouse = Warehouse.scratch(spark)
    replica = warehouse.replica
    replica.overwrite(replica.balanced(read_table(spark, folder, "session_replica")))
    return warehouse
