"""Storage layout for a collection's replica and its derived tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn import schemas
from sojourn.functions.months import replica_name
from sojourn.operators.payloads import with_stored_columns
from sojourn.runtime import scratch_folder
from sojourn.sources.stored import StoredTable


class _ReplicaTable(StoredTable):
    """A table that adds payload-derived columns on write if the input lacks them."""

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(with_stored_columns(rows))


@dataclass(frozen=True)
class Warehouse:
    """The stored tables of one collection. Each collection has its own folder under the root.

    Each access opens a table at its latest version. A table is created by its first write.
    """

    spark: SparkSession
    root: str
    collection: str = schemas.COLLECTION

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the Spark session's shared folder for a trial run."""
        return cls(spark, scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.collection.lower()}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
        key: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.path(name), schema, partition_by, sort_by, key
        )

    @property
    def replica(self) -> StoredTable:
        path = self.path(replica_name(self.collection))
        layout = {"partition_by": "partition_month", "sort_by": "partition_date"}
        return _ReplicaTable(
            self.spark, path, schemas.STORED_REPLICA, key=schemas.REPLICA_KEY, **layout
        )

    @property
    def rejects(self) -> StoredTable:
        """Records rejected during loading, partitioned by source type."""
        return self.table(
            "rejects", schemas.REJECTS, partition_by="source", sort_by="seq"
        )

    @property
    def daily_mart(self) -> StoredTable:
        return self.table(schemas.DAILY_MART_NAME, schemas.DAILY_MART)

    @property
    def device_mart(self) -> StoredTable:
        return self.table(schemas.DEVICE_MART_NAME, schemas.DEVICE_MART)
