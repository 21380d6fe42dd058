"""Streaming job tests. Each job is stopped during its second micro-batch and must fully recover."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from sojourn.errors import ConfigurationError
from sojourn.plans.maintenance import compact
from sojourn.streaming import activity, intake, replication
from sojourn.streaming.runner import read_landing
from tests.support import (
    assert_same_rows,
    at,
    make_large_payload_collection,
    collection,
    feed,
    lines,
    replica,
    session,
    get_job_group_stages,
    stop_at_commit,
    make_replica_row,
    collect_tuples,
)

BEFORE, AFTER = False, True


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a DataFrame to the landing directory and returns its stream."""
    landing_dir = tmp_path / "landing"

    def write_delivery(df):
        stream_df = read_landing(df.sparkSession, str(landing_dir), df.schema.toDDL())
        delivery_index = len(list(landing_dir.iterdir()))
        staging_dir = tmp_path / f"delivery-{delivery_index}"
        df.repartition(2).write.parquet(str(staging_dir))
        # Give later deliveries older modification times; this must not affect the results.
        mtime = time.time() - delivery_index * 30 * 86400
        for file in staging_dir.iterdir():
            os.utime(file, (mtime, mtime))
        staging_dir.rename(landing_dir / staging_dir.name)
        return stream_df

    return write_delivery


@pytest.fixture
def run_with_a_stop(deliver, warehouse):
    def run(job, deliveries, table, after):
        for delivery_index, df in enumerate(deliveries):
            stream_df = deliver(df)
            if delivery_index == 1:
                with stop_at_commit(table, after):
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        job(stream_df, warehouse).awaitTermination()
            else:
                job(stream_df, warehouse).awaitTermination()

    return run


@pytest.fixture
def portions(spark):
    """Three micro-batches with duplicates, a resent row, an undated first copy and very late data."""
    resent_row = session(
        1, "a", "2024-03-10 02:31", "2024-03-10 02:32", user_id=1, device="iPhone"
    )
    return [
        collection(
            spark,
            resent_row,
            session(2, "a", user_id=9),
            session(3, "hidden", start=None),
        ),
        collection(
            spark,
            resent_row,
            session(4, "hidden", user_id=9),
            session(
                5,
                "b",
                "2024-03-10 02:30",
                "2024-03-10 02:32",
                user_id=1,
                device="Android",
            ),
            session(6, None, user_id=9),
        ),
        collection(
            spark,
            session(7, "b", user_id=9),
            session(8, "c", "2001-01-01 00:04:59", user_id=1),
            session(9, "d", "2024-03-10 02:34:59", device="Mobile"),
        ),
    ]


@pytest.fixture
def batches(spark):
    return [
        feed(
            spark, session(1, "a", "2024-01-01", user_id=1, device="Opera", batch_no=1)
        ),
        feed(
            spark,
            session(2, "a", "2024-01-02", user_id=2, batch_no=2),
            session(3, "b", "2024-01-02", user_id=2, batch_no=2),
            session(4, None, batch_no=2),
        ),
        feed(spark, session(5, "a", "2001-02-01", batch_no=3)),
    ]


def test_change_batches_keep_marts_up_to_date(run_with_a_stop, batches, warehouse):
    run_with_a_stop(
        replication.follow_changes_into_marts, batches, "dm_device_usage", BEFORE
    )
    assert sorted(collect_tuples(warehouse.daily_mart.read())) == [
        (date(2001, 2, 1), 1, 0, None),
        (date(2024, 1, 1), 0, 0, 0.0),
        (date(2024, 1, 2), 2, 1, None),
    ]
    device_rows = sorted(collect_tuples(warehouse.device_mart.read()))
    assert device_rows == [("Desktop", "Opera", 0), ("Desktop", "Other", 3)]


@pytest.mark.parametrize(
    "table, after", [("rep_usersessions", BEFORE), ("audit_findings", AFTER)]
)
def test_deduplication_keeps_first_record(
    run_with_a_stop, portions, warehouse, table, after
):
    run_with_a_stop(replication.follow_collection, portions, table, after)
    assert sorted(
        collect_tuples(warehouse.replica.read(), "partition_month", "id", "session_id")
    ) == [
        ("2001_01", 1, "c"),
        *(("2024_03", 1, "a"), ("2024_03", 2, "b"), ("2024_03", 3, "d")),
    ]
    rejected_rows = sorted(collect_tuples(warehouse.rejects.read(), "seq", "reason"))
    assert rejected_rows == [(3, "undated"), (6, "keyless")]


def test_redelivered_batch_does_not_revert_newer_changes(deliver, batches, warehouse):
    for batch_df in (batches[0], batches[1], batches[0]):
        replication.follow_changes_into_marts(
            deliver(batch_df), warehouse
        ).awaitTermination()
    assert collect_tuples(warehouse.replica.read(), "parsed.user_id") == [
        ("2",),
        ("2",),
    ]
    daily_df = warehouse.daily_mart.read()
    device_df = warehouse.device_mart.read()
    assert collect_tuples(daily_df.filter("total_sessions > 0")) == [
        (date(2024, 1, 2), 2, 1, None)
    ]
    assert collect_tuples(device_df.filter("sessions_count > 0")) == [
        ("Desktop", "Other", 2)
    ]


def test_collection_stream_rejects_externally_written_replica(
    spark, deliver, warehouse
):
    warehouse.replica.overwrite(replica(spark, make_replica_row(1, "a", "2024-01-10")))
    with pytest.raises(ConfigurationError):
        replication.follow_collection(
            deliver(collection(spark, session(1, "a"))), warehouse
        )


@pytest.mark.parametrize("after", [BEFORE, AFTER])
def test_windows_count_each_session_and_user_once(
    run_with_a_stop, portions, warehouse, after
):
    run_with_a_stop(activity.follow_device_windows, portions, "device_windows", after)
    assert sorted(collect_tuples(activity.windows_table(warehouse).read())) == [
        (at("2001-01-01 00:00"), "Desktop", 1, 1, None),
        (at("2024-03-10 02:30"), "Mobile", 3, 1, 180.0),
    ]


@pytest.mark.parametrize("after", [BEFORE, AFTER])
def test_late_session_updates_totals_but_not_latest_session(
    run_with_a_stop, portions, warehouse, after
):
    run_with_a_stop(activity.follow_user_activity, portions, "user_activity", after)
    assert collect_tuples(activity.user_activity(warehouse)) == [
        (1, 3, at("2001-01-01 00:04:59"), at("2024-03-10 02:31"), 180.0, "a", "iPhone")
    ]


def test_micro_batch_writes_only_changed_users_and_compaction_merges_them(
    spark, deliver, warehouse
):
    history_df = collection(spark, *(session(n, f"s{n}", user_id=n) for n in range(50)))
    for batch_df in (history_df, collection(spark, session(99, "again", user_id=7))):
        activity.follow_user_activity(deliver(batch_df), warehouse).awaitTermination()
    table = activity.user_totals_table(warehouse)
    assert spark.read.parquet(table.folders("")[-1].path).count() == 1

    expected = [(user_id, 2 if user_id == 7 else 1) for user_id in range(50)]
    assert sorted(collect_tuples(table.read(), "user_id", "total_sessions")) == expected
    compact(table)
    assert sorted(collect_tuples(table.read(), "user_id", "total_sessions")) == expected
    assert not table.commit.corrections and len(table.files("")) == 1


def test_intake_stores_each_raw_line_exactly_once(spark, run_with_a_stop, warehouse):
    # All lines, including the malformed ones, are synthetic test data.
    expected_outcomes = {
        '{"session_id": 1, "start_time": "2024"}': "no_date",
        None: "broken",
        '{"session_id": "1", "start_time": "2024-01-01"}': "duplicate",
        '{"session_id": "b",  "start_time": "2024-01-02"}': "accepted",
        '{"start_time": "2024-01-01"}': "no_key",
        '{"session_id": "b"': "broken",
    }
    export_df = lines(spark, *expected_outcomes)
    deliveries = [
        export_df.filter(export_df.seq.between(start, start + 1)) for start in (1, 3, 5)
    ]
    run_with_a_stop(intake.follow_export, deliveries, "intake_quarantine", BEFORE)

    accepted = [
        (row.doc, "accepted")
        for row in intake.accepted_table(warehouse).read().collect()
    ]
    quarantined = collect_tuples(
        intake.quarantine_table(warehouse).read(), "doc", "outcome"
    )
    assert_same_rows(accepted + quarantined, list(expected_outcomes.items()))


def test_stream_with_trigger_interval_keeps_running(deliver, portions, warehouse):
    def wait_for_sessions(count):
        deadline = time.monotonic() + 120
        while collect_tuples(activity.user_activity(warehouse), "total_sessions") != [
            (count,)
        ]:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = activity.follow_user_activity(
        deliver(portions[0]), warehouse, every="1 second"
    )
    try:
        wait_for_sessions(1)
        deliver(portions[1])
        wait_for_sessions(2)
    finally:
        query.stop()


def test_collection_stream_shuffles_payloads_once(spark, warehouse, deliver):
    query = replication.follow_collection(
        deliver(make_large_payload_collection(spark, 200, 16_000)), warehouse
    )
    query.awaitTermination()
    shuffle_bytes = sum(
        stage.shuffleWriteBytes() for stage in get_job_group_stages(spark, query.runId)
    )
    assert warehouse.replica.read().filter("length(data) > 16000").count() == 200
    assert 0.5 * 200 * 16_000 < shuffle_bytes < 1.5 * 200 * 16_000
