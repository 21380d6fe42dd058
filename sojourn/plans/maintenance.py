"""Replica maintenance: repair, compaction, migration, and a typed table for analysts."""

import math
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    struct,
    unix_date,
    when,
)

from sojourn import schemas
from sojourn.functions.months import month_label
from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.ordering import with_sort_position
from sojourn.operators.payloads import unpack
from sojourn.operators.upsert import assign_ids, highest_ids
from sojourn.quality.audit import AuditResult, audit_replica
from sojourn.runtime import cached
from sojourn.sources.monthly import read_monthly_folders, union_months
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Stored rows that match on these columns are duplicates.
_ROW_KEY = ["partition_month", "id"]


def quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of rows removed by repairs; ``copies`` counts the removals of each row."""
    return warehouse.table("repair_quarantine", f"{schemas.REPLICA}, copies bigint")


def choose_survivors(replica: DataFrame) -> DataFrame:
    """Return the distinct rows with a ``copies`` count, ``right_month`` and a ``kept`` flag.

    One row is kept per session, preferring a row in the correct month partition. Ties are broken
    by latest date, then highest id, then lowest partition label.
    """
    replica = replica.withColumn("right_month", month_label(col("partition_date")))
    sort_key = struct(
        col("partition_month") != col("right_month"),
        bitwise_not(unix_date("partition_date")),
        bitwise_not("id"),
        "partition_month",
    )
    survivors = deduplicate_by_key(
        replica.drop("data", "parsed"), ["session_id"], order=sort_key
    )
    return (
        deduplicate_by_key(replica, _ROW_KEY, order="id", copies=count("*"))
        .join(survivors.select(*_ROW_KEY, lit(True).alias("kept")), _ROW_KEY, "left")
        .fillna(False, ["kept"])
    )


def repair_replica(warehouse: Warehouse) -> AuditResult:
    """Deduplicate sessions, move them to the correct partition, and quarantine the duplicates.

    Moved rows are assigned new ids in key order. Only partitions that lose a row are rewritten.
    The quarantine is written first, once per replica version, so an interrupted run loses no data.
    """
    replica = warehouse.replica
    stored = replica.read()
    is_kept = col("kept")
    month_matches = col("partition_month") == col("right_month")
    removed_copies = col("copies") - is_kept.cast("int")
    needs_repair = (removed_copies > 0) | ~month_matches
    with cached(choose_survivors(stored)) as df:
        affected_months, misplaced_count = df.agg(
            collect_set(when(needs_repair, col("partition_month"))),
            count_if(is_kept & ~month_matches),
        ).first()
        if affected_months:
            removed = df.withColumn("copies", removed_copies).filter(col("copies") > 0)
            quarantine_table(warehouse).append(removed, progress=replica.commit.version)

            misplaced = df.filter(is_kept & ~month_matches).withColumn(
                "partition_month", col("right_month")
            )
            misplaced = with_sort_position(misplaced, ["session_id"], "position")
            moved = assign_ids(
                misplaced,
                highest_ids(replica, replica.labels()),
                "position",
                misplaced_count,
            )
            retained = df.filter(
                is_kept & month_matches & col("partition_month").isin(affected_months)
            )
            repaired = retained.select(*stored.columns).union(
                moved.select(*stored.columns)
            )
            replica.replace(affected_months, replica.balanced(repaired))
    result = audit_replica(warehouse)
    result.require_passed()
    return result


@dataclass(frozen=True)
class CompactionResult:
    label: str
    files_before: int
    files_after: int


def compact(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact each partition's small files to about ``target_bytes`` and merge in corrections.

    Files of at least half the target size are skipped unless they contain a corrected key. Audits
    and marts do not treat compaction as a data change.
    """
    files_before = {label: table.files(label) for label in table.labels()}
    replaced_files, compacted_dfs = {}, []
    for label, sizes in files_before.items():
        corrected_files = table.files_to_fold(label)
        candidates = corrected_files | {
            file for file, size in sizes.items() if size < target_bytes / 2
        }
        num_output_files = math.ceil(
            sum(sizes[file] for file in candidates) / target_bytes
        )
        if corrected_files or num_output_files < len(candidates):
            replaced_files[label] = candidates
            compacted_dfs.append(
                table.read_files(label, sorted(candidates)).repartition(
                    num_output_files
                )
            )
    if compacted_dfs:
        table.rearrange(replaced_files, reduce(DataFrame.union, compacted_dfs))
    return [
        CompactionResult(label, len(files_before[label]), len(table.files(label)))
        for label in files_before
    ]


def compact_and_measure(
    replica: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a replica and return file counts and post-compaction statistics per partition."""
    file_counts = replica.spark.createDataFrame(
        [astuple(result) for result in compact(replica, target_bytes)],
        "partition_month string, files_before bigint, files_after bigint",
    )
    by_month = replica.read().groupBy("partition_month")
    partition_stats = by_month.agg(
        count("*").alias("row_count"),
        count_distinct("session_id").alias("distinct_sessions"),
        F.sum(octet_length("data")).alias("payload_bytes"),
    )
    return partition_stats.join(file_counts, "partition_month")


def migrate_monthly_tables(source: str, warehouse: Warehouse) -> None:
    """Load monthly tables from the ``source`` directory, overwriting those replica partitions."""
    tables = read_monthly_folders(warehouse.spark, source, warehouse.collection)
    warehouse.replica.replace(tables, union_months(warehouse.spark, tables))


def typed_sessions(replica: DataFrame) -> DataFrame:
    """Return every replica row with its payload flattened into typed columns."""
    return unpack(replica, *schemas.VALUE_FIELDS).select(
        "partition_month",
        "id",
        "session_id",
        "partition_date",
        "user_id",
        "start_time",
        "end_time",
        col("seconds").cast("double").alias("duration_seconds"),
        "device",
        "pages_visited",
        "actions",
    )


def write_typed_sessions(replica: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Rebuild the ``typed_sessions`` table so analysts do not have to parse JSON payloads."""
    sessions = typed_sessions(replica)
    table = warehouse.table(
        "typed_sessions", sessions.schema, "partition_month", "partition_date"
    )
    table.overwrite(sessions)
    return table
