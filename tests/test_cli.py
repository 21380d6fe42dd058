import pytest

from sojourn.cli import main
from sojourn.sources.documents import append_to_collection
from sojourn.sources.warehouse import Warehouse
from tests.support import feed, replica, session, make_replica_row, collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def total(df, column):
    return df.groupBy().sum(column).first()[0]


def test_end_to_end_from_seed_to_marts(spark, run, warehouse, tmp_path, capsys):
    source = tmp_path / "collection"
    target_args = ("--target", warehouse.root)
    assert run("seed", "--target", source, "--count", 300, "--year", 2024) == 0
    assert run("build-all", "--source", source, *target_args, "--strict") == 0
    assert "loaded=300" in capsys.readouterr().out

    assert run("seed", "--target", source, "--count", 50, "--year", 2024) == 0
    assert run("replicate", "--source", source, *target_args) == 0
    assert run("purge", "--source", source, *target_args) == 0
    for command in ("audit", "daily-mart", "device-mart", "refresh-marts", "unpack"):
        assert run(command, *target_args) == 0
    assert total(warehouse.daily_mart.read(), "total_sessions") == 350
    assert total(warehouse.device_mart.read(), "sessions_count") == 350

    table_args = ("--table", warehouse.replica.location.path)
    assert run("compact", *table_args) == 0
    capsys.readouterr()
    assert run("superseded", *table_args) == 0
    assert "partition_month=2024_" in capsys.readouterr().out
    assert run("show", *table_args, "--output", tmp_path / "plain") == 0
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 350


def test_replicate_export_supports_custom_collection(spark, run, tmp_path):
    export_path = tmp_path / "orders.json"
    export_path.write_text(
        '{"no": 1, "placed": "2024-03-05"}\n{"no": 1, "placed": "2024-04-05"}\n'
    )
    location_args = (
        "--source",
        export_path,
        "--target",
        tmp_path,
        "--collection",
        "Orders",
    )
    assert (
        run(
            "replicate-export",
            *location_args,
            "--key-field",
            "no",
            "--date-field",
            "placed"
        )
        == 0
    )
    table = Warehouse(spark, str(tmp_path), "Orders").replica
    assert table.location.path.endswith("rep_orders") and table.labels() == ["2024_03"]


def test_audit_exits_nonzero_until_replica_is_repaired(spark, run, warehouse):
    warehouse.replica.overwrite(
        replica(spark, *[make_replica_row(1, "a", "2024-01-01")] * 2)
    )
    target_args = ("--target", warehouse.root)
    assert [run(command, *target_args) for command in ("audit", "repair", "audit")] == [
        1,
        0,
        0,
    ]


def test_batch_stream_and_history_commands_process_change_feed(spark, run, tmp_path):
    source_args = ("--source", tmp_path / "feed")
    changes_df = feed(
        spark, session(1, "a", batch_no=1), session(2, "a", object_id="5f", batch_no=2)
    )
    append_to_collection(changes_df, str(tmp_path / "feed"))
    commands = {
        "batch": ["apply-changes"],
        "stream": ["stream", "changes", "--until-done"],
    }
    for name, command in commands.items():
        assert run(*command, *source_args, "--target", tmp_path / name) == 0
        [(payload,)] = collect_tuples(
            Warehouse(spark, str(tmp_path / name)).replica.read(), "data"
        )
        assert '"_id":"5f"' in payload
    assert run("history", *source_args, "--target", tmp_path / "batch") == 0


def test_replicate_fails_without_source_argument(run, warehouse):
    assert run("replicate", "--target", warehouse.root) == 1


def test_runs_query_by_name(run, sample_extract, capsys):
    assert run("query", "list_partitions", "--source", sample_extract) == 0
    assert "rep_usersessions_2024_01" in capsys.readouterr().out
