"""Propagate source deletes and expirations to the replica and both marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count

from sojourn.operators.joins import join_lookup
from sojourn.plans.refresh import refresh_marts
from sojourn.runtime import materialise, materialise_with_totals
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse


def purge_log(warehouse: Warehouse) -> StoredTable:
    """Return the log of deleted row counts per purge, month and date. It stores no row contents."""
    schema = "partition_month string, partition_date date, removed_rows bigint"
    return warehouse.table("purge_log", schema)


def purge_deleted_sessions(collection: DataFrame, warehouse: Warehouse) -> list[str]:
    """Delete rows whose key is no longer in ``collection``, which must be a full source snapshot.

    Only partitions with deleted rows are rewritten, and the marts are refreshed. Rerunning the
    same call completes an interrupted purge.

    Superseded files written by this process are deleted. Those from earlier runs may still be in
    use by other jobs and are returned instead: erasure is complete once retention removes them.
    """
    replica = warehouse.replica
    source_keys = materialise(collection.select("session_id").distinct())
    deleted_counts, totals = materialise_with_totals(
        join_lookup(replica.read(), source_keys, "session_id", "left_anti")
        .groupBy("partition_month", "partition_date")
        .agg(count("*").alias("removed_rows")),
        months=collect_set("partition_month"),
    )
    if affected_months := totals["months"]:
        purge_log(warehouse).append(deleted_counts, progress=replica.commit.version)
        retained = join_lookup(
            replica.read(affected_months), source_keys, "session_id", "left_semi"
        )
        replica.replace(affected_months, replica.balanced(retained))
    refresh_marts(warehouse)
    replica.discard_own_superseded()
    return replica.superseded_files()
