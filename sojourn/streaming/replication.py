"""Streaming jobs that keep the replica and its downstream marts up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from sojourn.errors import ConfigurationError
from sojourn.operators import staging
from sojourn.operators.upsert import insert_sessions
from sojourn.plans.refresh import refresh_marts
from sojourn.plans.replication import add_rejects, apply_changes, measure
from sojourn.quality.audit import audit_replica
from sojourn.runtime import cached, run_concurrently
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.first_copies import (
    get_source_rows,
    get_first_seen_rows,
    start_dedup_stream,
    replace_source_rows,
)
from sojourn.streaming.runner import start

# Both change feed jobs write to the replica, so they share a checkpoint.
_CHANGE_FEED = "changes"


def follow_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming change batches and audit the replica. Later batches take precedence."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_changes(batch_df, warehouse)
        audit_replica(warehouse)

    return start(changes, process_batch, warehouse, _CHANGE_FEED, every)


def follow_changes_into_marts(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming change batches and refresh both marts.

    The marts are recomputed from the changed parts of the replica. A running aggregate could not
    retract an updated session's earlier contribution, especially to a distinct count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_changes(batch_df, warehouse)
        refresh_marts(warehouse)

    return start(changes, process_batch, warehouse, _CHANGE_FEED, every)


def follow_collection(
    collection: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Replicate a growing collection from the beginning into a dedicated replica.

    The result matches a full load on every run. The first row for a key is never replaced, so
    writes are append-only and no monthly partition is rewritten.
    """
    replica = warehouse.replica
    if replica.labels() and replica.commit.progress is None:
        raise ConfigurationError(
            "the replica holds sessions whose keys this stream has not seen"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        envelopes_df = staging.to_envelope(get_source_rows(batch_df))
        stubs_df = staging.to_stubs(envelopes_df)
        null_key_df = stubs_df.filter(isnull("session_id")).withColumn("copies", lit(1))
        deduped_df = get_first_seen_rows(
            replace_source_rows(batch_df, stubs_df)
        ).unionByName(null_key_df)
        with cached(staging.stage_stubs(deduped_df)) as staged_df:
            counts, sessions = measure(staged_df, envelopes_df)
            rejected_df = staging.get_rejected_rows(
                staged_df, staging.WHOLE_COLLECTION, envelopes_df
            )
            run_concurrently(
                warehouse.spark,
                lambda: insert_sessions(warehouse.replica, sessions, progress=batch_id),
                lambda: add_rejects(
                    rejected_df, counts, warehouse, staging.WHOLE_COLLECTION
                ),
            )
        audit_replica(warehouse)

    return start_dedup_stream(collection, process_batch, warehouse, "collection", every)
