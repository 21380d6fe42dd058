from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5

from sojourn.plans import maintenance
from sojourn.plans.maintenance import CompactionResult
from tests.support import (
    Stopped,
    assert_same_rows,
    collection,
    replica,
    session,
    stop_at_commit,
    make_replica_row,
    collect_replica_rows,
    collect_tuples,
)

CORRUPT_REPLICA_ROWS = [
    *[make_replica_row(1, "copied", "2024-01-01")] * 3,
    make_replica_row(8, "two-months", "2024-01-05"),
    make_replica_row(2, "two-months", "2024-02-05"),
    make_replica_row(1, "two-months", "2024-04-05", "backup"),
    make_replica_row(2, "stray-b", "2024-01-07", "backup"),
    make_replica_row(3, "stray-a", "2024-01-08", "backup"),
    make_replica_row(5, "sound", "2024-03-01"),
]


@pytest.mark.parametrize("stop_at", [None, "repair_quarantine", "rep_usersessions"])
def test_repair_deduplicates_sessions_and_recovers_from_interruption(
    spark, warehouse, stop_at
):
    warehouse.replica.overwrite(replica(spark, *CORRUPT_REPLICA_ROWS))
    valid_partition_dirs = warehouse.replica.folders("2024_03")
    if stop_at:
        with stop_at_commit(stop_at), pytest.raises(Stopped):
            maintenance.repair_replica(warehouse)
        assert_same_rows(collect_replica_rows(warehouse), CORRUPT_REPLICA_ROWS)

    assert maintenance.repair_replica(warehouse).passed
    repaired = warehouse.replica
    assert sorted(
        collect_tuples(repaired.read(), "partition_month", "id", "session_id")
    ) == [
        *(
            ("2024_01", 1, "copied"),
            ("2024_01", 9, "stray-a"),
            ("2024_01", 10, "stray-b"),
        ),
        *(("2024_02", 2, "two-months"), ("2024_03", 5, "sound")),
    ]
    assert (
        "backup" not in repaired.labels()
        and repaired.folders("2024_03") == valid_partition_dirs
    )
    quarantined_rows = [
        (*CORRUPT_REPLICA_ROWS[0], 2),
        (*CORRUPT_REPLICA_ROWS[3], 1),
        (*CORRUPT_REPLICA_ROWS[5], 1),
    ]
    assert_same_rows(
        collect_tuples(maintenance.quarantine_table(warehouse).read()), quarantined_rows
    )

    maintenance.repair_replica(warehouse)
    assert warehouse.replica.commit == repaired.commit


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, warehouse):
    rows = [make_replica_row(1, "a", "2024-01-01")] * 3 + [
        make_replica_row(1, "b", "2024-02-01")
    ]
    for row in rows:
        warehouse.replica.append(replica(spark, row))
    before = warehouse.replica
    with stop_at_commit("rep_usersessions"), pytest.raises(Stopped):
        maintenance.compact(warehouse.replica)
    assert_same_rows(collect_replica_rows(warehouse), rows)

    results = maintenance.compact(warehouse.replica)
    assert results == [
        CompactionResult("2024_01", 3, 1),
        CompactionResult("2024_02", 1, 1),
    ]
    after = warehouse.replica
    assert_same_rows(collect_replica_rows(warehouse), rows)
    assert after.folders("2024_02") == before.folders("2024_02")
    assert after.changed_since(before.commit.version) == []

    metrics = sorted(collect_tuples(maintenance.compact_and_measure(warehouse.replica)))
    assert metrics == [("2024_01", 3, 1, 6, 1, 1), ("2024_02", 1, 1, 2, 1, 1)]
    assert warehouse.replica.commit == after.commit


def test_large_partition_is_compacted_into_files_near_target_size(spark, warehouse):
    table = warehouse.table("texts", "text string, month string", "month")
    text_df = spark.range(12_000, numPartitions=24).select(
        md5(col("id").cast("string"))
    )
    table.overwrite(text_df.toDF("text").withColumn("month", lit("m")))
    total_bytes = sum(table.files("m").values())

    assert maintenance.compact(table, target_bytes=total_bytes // 4 + 1) == [
        CompactionResult("m", 24, 4)
    ]
    assert table.read().distinct().count() == 12_000


def test_compaction_skips_full_files_unless_they_contain_corrected_rows(
    spark, warehouse
):
    def make_text_df(start, end, num_files, version="old"):
        df = spark.range(start, end, numPartitions=num_files)
        return df.selectExpr(
            "id", f"'{version}' || md5(string(id)) AS text", "'m' AS month"
        )

    table = warehouse.table(
        "texts", make_text_df(0, 1, 1).schema, "month", key=["month", "id"]
    )
    table.append(make_text_df(0, 9000, 3))
    full_files = table.files("m")
    target_bytes = max(full_files.values())
    table.append(make_text_df(9000, 9008, 8))
    assert maintenance.compact(table, target_bytes) == [CompactionResult("m", 11, 4)]
    assert full_files.keys() < table.files("m").keys()

    for version in ("newer", "newest"):
        table.correct(make_text_df(5, 6, 1, version), {"m": 1})
    rows = collect_tuples(table.read())
    assert len(rows) == 9008 and dict(row[:2] for row in rows)[5].startswith("newest")
    maintenance.compact(table, target_bytes)
    assert (
        len(full_files.keys() & table.files("m").keys()) == 2
        and not table.commit.corrections
    )
    table.discard_own_superseded()
    assert_same_rows(collect_tuples(table.read()), rows)


def test_migration_loads_only_matching_monthly_tables_and_is_idempotent(
    spark, warehouse, tmp_path
):
    legacy_dir = tmp_path / "legacy"
    tables = {
        "rep_usersessions_2024_01": CORRUPT_REPLICA_ROWS[:4],
        "rep_usersessions_backup": CORRUPT_REPLICA_ROWS[5:8],
    }
    for name, rows in (
        tables | {"rep_orders_2024_03": CORRUPT_REPLICA_ROWS[8:]}
    ).items():
        replica(spark, *rows).drop("partition_month").write.parquet(
            str(legacy_dir / name)
        )
    original_files = sorted(legacy_dir.rglob("*"))

    for _ in range(2):
        maintenance.migrate_monthly_tables(str(legacy_dir), warehouse)
        assert_same_rows(
            collect_replica_rows(warehouse),
            CORRUPT_REPLICA_ROWS[:4] + CORRUPT_REPLICA_ROWS[5:8],
        )
    assert sorted(legacy_dir.rglob("*")) == original_files
