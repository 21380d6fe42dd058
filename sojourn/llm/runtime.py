"""Shared Spark helpers for the corpus operators: text columns, Python UDFs and materialization."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, count, lit

import sojourn
from sojourn.llm.arrays import slice_by_bytes
from sojourn.runtime import default_settings, materialise_with_totals, scratch_folder
from sojourn.sources.files import Location

# Shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Python worker memory is outside the executor heap, and Spark's default text batches are large.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def materialize_with_totals(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` to shared storage and return them with their global aggregates."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise_with_totals(rows, **totals)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, totals = materialize_with_totals(rows, rows=count("*"))
    return materialized, totals["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    return materialize_and_count(rows)[0]


def broadcast_if_small(rows: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows`` is small enough. Assumes a few fixed-width columns."""
    return broadcast(rows) if num_rows <= _MAX_BROADCAST_ROWS else rows


def prepare_python_tasks(spark: SparkSession) -> None:
    """Distribute this package to executors and set a small Arrow batch size unless configured."""
    _distribute_package_once(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_SIZE_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_SIZE_CONF)


@cache
def _distribute_package_once(sc: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(sojourn.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{scratch_folder(spark)}.zip")
    target.publish_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a non-null text column."""
    prepare_python_tasks(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[part]) for part in slice_by_bytes(texts)])

    return arrow_udf(apply, return_type)


def map_text_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Flat-map ``func`` over slices of ``rows``. The ``text`` column must not contain nulls."""
    prepare_python_tasks(rows.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"]):
                yield func(batch[part])

    return rows.mapInArrow(apply, schema)
