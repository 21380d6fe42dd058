import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from sojourn import runtime
from sojourn.errors import ConcurrentWriteError, ConfigurationError
from sojourn.quality.source_checks import count_rule_violations
from sojourn.sources import documents
from sojourn.sources import stored as stored_module
from sojourn.sources.extracts import read_table
from sojourn.sources.stored import StoredTable
from sojourn.sources.synthetic import AGENTS, generate_sessions
from tests.odd_extract import PARTITION_LABELS, generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    collection,
    make_dataframe,
    lines,
    session,
    settings,
    stop_at_commit,
    collect_tuples,
)

TABLE_SCHEMA = "n int, label string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "numbers"), TABLE_SCHEMA, "label")


def test_missing_table_reads_as_empty(spark, open_table, tmp_path):
    assert not open_table().exists()
    assert open_table().read().columns == ["n", "label"]
    assert collect_tuples(open_table().read()) == []
    assert collect_tuples(read_table(spark, str(tmp_path), "session_replica")) == []
    with pytest.raises(ConfigurationError):
        StoredTable.open(spark, str(tmp_path / "numbers"))


def test_partition_labels_round_trip(spark, open_table):
    rows = list(
        enumerate([*PARTITION_LABELS, "{a,b}", "[x]", "2024-01-01", " padded "])
    )
    open_table().append(make_dataframe(spark, rows, TABLE_SCHEMA))
    reopened = StoredTable.open(spark, open_table().location.path)
    assert reopened.labels() == sorted(label for _, label in rows)
    assert sorted(collect_tuples(reopened.read())) == rows


def test_replacing_partitions_preserves_other_partitions_and_reader_snapshots(
    spark, open_table
):
    table = open_table()
    initial_rows = [(1, "a"), (2, "b"), (3, "c")]
    table.append(make_dataframe(spark, initial_rows, TABLE_SCHEMA))
    snapshot_df = table.read()
    old_folders = {label: table.folders(label) for label in "abc"}

    table.replace(["a", "b"], make_dataframe(spark, [(4, "a"), (5, "d")], TABLE_SCHEMA))
    assert sorted(collect_tuples(open_table().read())) == [(3, "c"), (4, "a"), (5, "d")]
    assert table.folders("c") == old_folders["c"]
    assert table.changed_since(1) == ["a", "b", "d"]
    assert sorted(collect_tuples(snapshot_df)) == initial_rows
    superseded_folders = {str(Path(file).parent) for file in table.superseded_files()}
    assert superseded_folders == {old_folders[label][0].path for label in "ab"}
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.location.path)


def test_discards_only_superseded_files_written_by_current_process(
    spark, open_table, monkeypatch
):
    table = open_table()
    table.overwrite(make_dataframe(spark, [(1, "a")], TABLE_SCHEMA))
    (previous_run_file,) = Path(table.location.path).rglob("*.parquet")
    monkeypatch.setattr(stored_module, "_OWN_WRITES", set())
    for number in (2, 3):
        table.overwrite(make_dataframe(spark, [(number, "a")], TABLE_SCHEMA))
    table.discard_own_superseded()
    assert table.superseded_files() == [str(previous_run_file)]
    assert collect_tuples(open_table().read()) == [(3, "a")]


def test_uncommitted_write_is_not_visible(spark, open_table):
    open_table().append(make_dataframe(spark, [(1, "a")], TABLE_SCHEMA))
    with stop_at_commit("numbers"), pytest.raises(Stopped):
        open_table().overwrite(make_dataframe(spark, [(2, "a")], TABLE_SCHEMA))
    assert collect_tuples(open_table().read()) == [(1, "a")]


def test_stale_writer_raises_concurrent_write_error(spark, open_table):
    stale_writer = open_table()
    concurrent_writer = open_table()
    concurrent_writer.append(make_dataframe(spark, [(1, "a")], TABLE_SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(make_dataframe(spark, [(2, "a")], TABLE_SCHEMA))
    assert collect_tuples(open_table().read()) == [(1, "a")]


def test_append_is_idempotent_and_rejects_stale_progress(spark, open_table):
    df = make_dataframe(spark, [(1, "a")], TABLE_SCHEMA)
    for progress in (0, 0, 1, 1):
        open_table().append(df, progress)
    assert open_table().read().count() == 2
    with pytest.raises(ConfigurationError):
        open_table().append(df, progress=0)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(cluster_spark)
    cluster_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.scratch_folder(cluster_spark).startswith("hdfs:///shared/sojourn-")


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_appended_documents_round_trip(spark, tmp_path, file_format):
    path = tmp_path / "collection"
    extreme_dates_session = session(
        0, "old", "0001-01-01", "9999-12-31 23:59:59.999999"
    )
    df = collection(
        spark, extreme_dates_session, *generate_edge_case_tables()["user_sessions"]
    )
    documents.append_to_collection(df, str(path), file_format)
    initial_files = {file: file.read_bytes() for file in path.glob("part-*")}
    documents.append_to_collection(df, str(path), file_format)

    assert all(file.read_bytes() == content for file, content in initial_files.items())
    stored_df = documents.read_collection(spark, str(path), file_format)
    assert_same_rows(collect_tuples(stored_df), collect_tuples(df) * 2)


def test_numbered_lines_round_trip(spark, tmp_path):
    df = lines(spark, None, "", '{"a":\n1}', "not json\r")
    documents.write_numbered_lines(df, str(tmp_path / "export"))
    stored_df = documents.read_numbered_lines(spark, str(tmp_path / "export"))
    assert_same_rows(collect_tuples(stored_df), collect_tuples(df))


def test_plain_lines_are_ordered_by_file_and_then_by_line(spark, tmp_path: Path):
    input_lines = [f"line {n * 7919 % 1000}" for n in range(1000)]
    (tmp_path / "a.json").write_text("\n".join(input_lines[:100]))
    (tmp_path / "b.json").write_text("\n".join(input_lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_tuples(documents.read_plain_lines(spark, str(tmp_path)))
    assert [text for _, text in sorted(actual)] == input_lines


def test_source_without_seq_is_ordered_by_object_id(spark):
    df = collection(
        spark, *(session(None, key, object_id=key) for key in ("65b", "65c", "65a"))
    )
    ordered = sorted(
        collect_tuples(documents.with_insertion_seq(df), "seq", "object_id")
    )
    assert [key for _, key in ordered] == ["65a", "65b", "65c"]
    with pytest.raises(SparkRuntimeException, match="has no seq"):
        documents.require_seq(df).collect()


def test_generated_sessions_are_valid_and_cover_full_value_ranges(spark):
    sessions_df = generate_sessions(spark, year=2024, count=5000, users=20)
    assert {
        row.failed_rows for row in count_rule_violations(sessions_df).collect()
    } == {0}

    rows = sessions_df.collect()
    assert (
        len({row.session_id for row in rows})
        == len({row.object_id for row in rows})
        == 5000
    )
    assert all(re.fullmatch("[0-9a-f]{24}", row.object_id) for row in rows)
    assert {row.user_id for row in rows} == set(range(1, 21))
    assert {(row.end_time - row.start_time).seconds for row in rows} == set(
        range(60, 7201, 60)
    )
    assert {(len(row.pages_visited), len(row.actions)) for row in rows} == {
        (pages, actions) for pages in range(1, 6) for actions in range(1, 6)
    }
    assert {row.device for row in rows} == set(AGENTS)
    days = {row.start_time.date() for row in rows}
    assert (min(days), max(days), len(days)) == (
        date(2024, 1, 1),
        date(2024, 12, 31),
        366,
    )


def test_generated_sessions_depend_only_on_seq_and_seed(spark):
    expected_df = generate_sessions(spark, 2024, count=100, seed=1).filter(
        col("seq") >= 60
    )
    offset_df = generate_sessions(spark, 2024, count=40, seed=1, first_seq=60)
    assert_same_rows(collect_tuples(offset_df), collect_tuples(expected_df))
    other_seed_df = generate_sessions(spark, 2024, count=100, seed=2)
    assert not set(collect_tuples(other_seed_df, "session_id")) & set(
        collect_tuples(expected_df, "session_id")
    )
