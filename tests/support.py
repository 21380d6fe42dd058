"""Test helpers for building small inputs, comparing results and injecting job failures."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    sequence,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn import schemas
from sojourn.sources.extracts import TABLES
from sojourn.sources.files import Location


def at(text):
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def make_arrow_table(records, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def session(seq, session_id, start="2024-01-10 09:00", end=None, **extra_fields):
    return {
        "seq": seq,
        "session_id": session_id,
        "start_time": at(start),
        "end_time": at(end),
        **extra_fields,
    }


def collection(spark, *sessions):
    return make_dataframe(spark, sessions, schemas.SESSIONS)


def make_large_payload_collection(spark, count, page_bytes):
    """Build sessions across two months, each with a poorly compressible page of ``page_bytes`` bytes."""
    chunk_ids = sequence(lit(1), lit(page_bytes // 64))
    page_chunks = transform(
        chunk_ids, lambda chunk_id: sha2(concat_ws("/", "seq", chunk_id), 256)
    )
    sessions = (session(n, f"s{n}", f"2024-0{n % 2 + 1}-10") for n in range(count))
    return collection(spark, *sessions).withColumn(
        "pages_visited", array(array_join(page_chunks, ""))
    )


def feed(spark, *sessions):
    return make_dataframe(spark, sessions, schemas.CHANGES)


def lines(spark, *documents):
    json_lines = [
        json.dumps(doc) if isinstance(doc, dict) else doc for doc in documents
    ]
    return make_dataframe(spark, enumerate(json_lines, start=1), schemas.LINES)


def make_replica_row(row_id, key, day, label=None, **payload):
    label = day[:7].replace("-", "_") if label is None else label
    return row_id, key, date.fromisoformat(day), json.dumps(payload), label


def replica(spark, *rows):
    return make_dataframe(spark, rows, schemas.REPLICA)


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def collect_tuples(df, *columns):
    """Collect the rows as tuples, in no guaranteed order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_replica_rows(warehouse):
    """Collect the warehouse's replica as tuples in the ``make_replica_row`` format."""
    return collect_tuples(
        warehouse.replica.read().drop("parsed", "fingerprint", "batch_no")
    )


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        normalized_row = tuple(
            (
                b
                if isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)
                else a
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert normalized_row == expected_row


def run_sql(extract_dir, statement):
    """Run a DuckDB statement against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{extract_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_and_get_stages(spark, job):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured by a test")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_stages(spark, group_id)


def get_job_group_stages(spark, group_id):
    """Return a job group's stage metrics. Only skipped stages may be missing from the status store."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForGroup(group_id):
        stage_ids = [
            n for n in tracker.getJobInfo(job_id).stageIds if tracker.getStageInfo(n)
        ]
        stages.update({n: store.lastStageAttempt(n) for n in stage_ids})
        num_completed = sum(
            stages[n].status().toString() == "COMPLETE" for n in stage_ids
        )
        assert num_completed >= store.job(job_id).numCompletedStages()
    return list(stages.values())


def measure_rows_shuffled_and_written(spark, job):
    """Run ``job`` and return its shuffle write and output row counts from Spark's stage metrics."""
    stages = run_and_get_stages(spark, job)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def measure_shuffle_bytes(spark, job):
    return sum(stage.shuffleWriteBytes() for stage in run_and_get_stages(spark, job))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop_at_commit(table_name, after=False):
    """Return a patch that raises ``Stopped`` just before, or just after, a commit to the table."""
    original_publish = Location.publish_text

    def publish_or_fail(location, text):
        is_target = f"/{table_name}/" in location.path
        if after or not is_target:
            original_publish(location, text)
        if is_target:
            raise Stopped(table_name)

    return mock.patch.object(Location, "publish_text", publish_or_fail)
