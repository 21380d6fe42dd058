"""Spark session setup and storage for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sojourn.errors import ConfigurationError

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same plans for each batch; these two settings reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, a small batch is cached in as many partitions as the largest shuffle needs.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("sojourn").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sojourn-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/sojourn-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage and reading them back.

    The result survives executor loss. Unlike a checkpoint, Parquet also gives the planner accurate
    size statistics for broadcast join decisions and supports column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_totals(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and compute the global aggregates in ``totals`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in totals.items())
    )
    return materialise(observed), observation.get


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently. Wait for all, then return results or raise on failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)
