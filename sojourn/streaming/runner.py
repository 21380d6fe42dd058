"""Helpers for reading streaming input, starting queries and running backfills."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sojourn.runtime import default_settings, empty_dataframe, scratch_folder
from sojourn.sources.documents import append_to_collection, read_collection
from sojourn.sources.files import Location
from sojourn.sources.warehouse import Warehouse

EVERY_FIVE_MINUTES = "5 minutes"

# Deduplication state never expires, so store it on disk in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Raise maxFileAge: by default Spark skips files more than a week older than the newest file.
_LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

BatchHandler = Callable[[DataFrame, int], None]
StreamJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def read_landing(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream files from a landing folder and its subfolders.

    Deliveries must arrive atomically and in source order: write each elsewhere, then move the file
    or folder in. A micro-batch reads all available files, so it never splits a delivery.
    """
    Location(spark, path).make_folder()
    return read_collection(
        spark, path, file_format, schema, _LANDING_OPTIONS, streaming=True
    )


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, at an interval or until available input is consumed.

    The checkpoint is stored in the warehouse under ``name``. After a restart the last micro-batch
    may be replayed with the same batch ID, so ``handler`` must be idempotent.
    """
    spark = warehouse.spark

    def process_in_main_session(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session in which adaptive query execution may be off.
        handler(empty_dataframe(spark, batch_df.schema).union(batch_df), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_in_main_session)
        .trigger(**trigger)
    )
    with default_settings(spark, _STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=warehouse.path(f"_progress/{name}"))


def backfill(
    df: DataFrame,
    job: StreamJob,
    warehouse: Warehouse,
    order_by: str = "seq",
    num_chunks: int = 3,
    file_format: str = "parquet",
) -> None:
    """Replay an existing table through a streaming job in chunks, restarting the job for each.

    Chunks are roughly equal in size and ordered by ``order_by``; tied rows stay in the same chunk.
    """
    spark = warehouse.spark
    folder = Location(spark, scratch_folder(spark))
    staging = folder / "prepared"
    landing = folder / "landing"

    bounds = df.approxQuantile(
        order_by, [i / num_chunks for i in range(1, num_chunks)], 0.01
    )
    chunk_column = sum(
        ((col(order_by) > int(bound)).cast("int") for bound in bounds), lit(0)
    )
    chunked_df = df.withColumn("portion", chunk_column)
    append_to_collection(chunked_df, staging.path, file_format, partition_by="portion")

    stream_df = read_landing(spark, landing.path, df.schema.toDDL(), file_format)
    for chunk_id in range(num_chunks):
        chunk_folder = staging / f"portion={chunk_id}"
        if chunk_folder.exists():
            chunk_folder.move_to(landing / f"delivery-{chunk_id:06d}")
            job(stream_df, warehouse).awaitTermination()
