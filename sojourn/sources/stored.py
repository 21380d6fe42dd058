"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Overwriting Parquet in place deletes the old files before the new ones are committed. Here every
write goes to a new folder, and a small commit file then lists the folders that make up the table::

    table/_data/write=v0000000007-<id>/partition_month=2024_01/*.parquet
    table/_commits/0000000007.json

Readers never see a partial write, and an existing DataFrame stays valid across later commits.
Spark ignores folders that begin with an underscore, so a plain Parquet read of the table fails
instead of returning superseded rows.

Tables with a key support merge-on-read upserts, called *corrections*. A correction supersedes
earlier rows with the same keys, whose files are left unchanged until the table is compacted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from sojourn.errors import ConcurrentWriteError, ConfigurationError
from sojourn.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prefilter_by_batch_keys,
)
from sojourn.runtime import empty_dataframe, run_concurrently
from sojourn.sources.files import Location

_COMMITS_FOLDER = "_commits"
_DEFAULT_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# zstd compresses JSON payloads much better than Spark's default codec.
_COMPRESSION = "zstd"

# Write folders created by this process. Cleanup only deletes files in these folders.
_OWN_WRITES: set[str] = set()

_Scan = Callable[[Sequence[str]], DataFrame]


def unescape_partition_value(escaped: str) -> str:
    """Decode a partition value that Spark escaped for use in a folder name."""
    return "" if escaped == _DEFAULT_PARTITION_FOLDER else unquote(escaped)


def _next_version_prefix(version: int) -> str:
    """Return the write ID prefix for the next version, zero-padded so IDs sort by version."""
    return f"v{version + 1:010d}"


def _parse_version(path: str) -> str:
    return path.partition("-")[0]


def _parse_partition_folder(path: str) -> str:
    """Return the partition folder in a data path, or an empty string if unpartitioned."""
    return next((part for part in path.split("/")[1:] if "=" in part), "")


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. An unpartitioned table has the single partition ``""``.

    ``folders`` lists each partition's folders, or individual files for a partly dropped folder.
    ``corrections`` maps the folders that hold corrections to an upper bound on their key count.
    ``changed_in`` records the last version that changed each partition's rows, and ``rewritten_in``
    the last that removed any of its files. ``highest_ids`` holds its maximum ID, where known.
    ``progress`` is the last processed source offset: a micro-batch ID or the version of another
    table. Committing it with the data makes retries idempotent.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    corrections: dict[str, int] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    rewritten_in: dict[str, int] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)
    progress: int | None = None
    layout: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, table: Location) -> "Commit":
        name = (table / _COMMITS_FOLDER).last_name("*.json")
        return (
            cls(**json.loads((table / _COMMITS_FOLDER / name).read_text()))
            if name
            else cls()
        )


class StoredTable:
    """A snapshot of a table at the time it was opened, plus writes made through this instance.

    Only one writer at a time is supported; a conflicting commit fails instead of losing rows.
    ``key`` must include the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.key = list(key)
        self.commit = Commit.latest(self.location)
        self._data = self.location / "_data"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table with the schema and partitioning that it was written with."""
        if layout := Commit.latest(Location(spark, path)).layout:
            return cls(spark, path, **layout)
        raise ConfigurationError(f"there is no stored table at {path}")

    def exists(self) -> bool:
        return self.commit.version > 0

    def labels(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(self.commit.folders)

    def changed_since(self, version: int | None) -> list[str]:
        """Return the partitions written or dropped after ``version``."""
        changes = self.commit.changed_in.items()
        return sorted(
            partition
            for partition, changed_in in changes
            if changed_in > (version or 0)
        )

    def extended_since(self, version: int | None) -> list[str]:
        """Return the changed partitions that had files at ``version`` and retain all of them."""
        return [
            partition
            for partition in self.changed_since(version)
            if self.commit.rewritten_in.get(partition, 0) <= (version or 0)
            and self._split(version or 0, [partition])[0]
        ]

    def has_applied(self, progress: int) -> bool:
        """Return whether ``progress`` is the last committed offset, as it is on a retry."""
        if self.commit.progress is not None and progress < self.commit.progress:
            raise ConfigurationError(
                f"{self.location.path} is ahead of its source; was saved progress reset?"
            )
        return progress == self.commit.progress

    def folders(self, partition: str) -> list[Location]:
        return [self._data / path for path in self._names([partition])]

    def files(self, partition: str) -> dict[str, int]:
        """Return a partition's file sizes, keyed by path relative to the data folder."""
        return {
            file: size
            for path in self._names([partition])
            for file, size in self._files(path)
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A missing table reads as empty."""
        paths = self._names(partitions)
        return self._current_rows(paths, paths, self._scan)

    def read_keys(
        self, batch: DataFrame, count: int, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a superset of the rows matching the keys in ``batch``, which has ``count`` rows.

        For a small batch, rows and corrections for other keys are filtered out before any shuffle.
        """
        return self._rows_of_keys(self._names(partitions), batch, count)

    def read_files(self, partition: str, files: Sequence[str]) -> DataFrame:
        """Read the given files of a partition, excluding rows superseded by corrections."""
        return self._current_rows(files, self._names([partition]), self._scan)

    def changes_since(self, version: int, partitions: Sequence[str]) -> DataFrame:
        """Return before and after rows for the keys written since ``version``.

        ``partitions`` must come from ``extended_since``. ``sign`` is -1 for a row as of ``version``
        and 1 for a current row. Unchanged rows may also appear, with both signs.
        """
        old_paths, new_paths = self._split(version, partitions)
        written_df = self._scan(new_paths)
        count = written_df.count()
        before_df, after_df = (
            self._rows_of_keys(paths, written_df, count).withColumn("sign", lit(sign))
            for paths, sign in ((old_paths, -1), (old_paths + new_paths, 1))
        )
        return before_df.union(after_df)

    def files_to_fold(self, partition: str) -> set[str]:
        """Return a partition's files to compact: those holding corrections or superseded rows."""
        paths = self._names([partition])
        if self.commit.corrections.keys().isdisjoint(paths):
            return set()
        keys_df = self._latest_corrections(paths, self._scan)
        df = self._scan(paths).select(*self.key, "write", "_metadata.file_name")
        corrected_df = df.join(keys_df, self.key, "left_semi").select(
            "write", "file_name"
        )
        affected = {tuple(row) for row in corrected_df.distinct().collect()}
        parts = {
            file: file.removeprefix("write=").split("/")
            for file in self.files(partition)
        }
        return {
            file
            for file, (write_id, *_, name) in parts.items()
            if (write_id, name) in affected
        }

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to produce evenly sized files, even when partitions are skewed.

        A write itself does not shuffle: each task writes one file for each partition it holds.
        """
        columns = [self.partition_by] if self.partition_by else []
        return self._conform(rows).hint("rebalance", *columns)

    def append(
        self,
        rows: DataFrame,
        progress: int | None = None,
        highest_ids: Mapping[str, int] | None = None,
    ) -> None:
        """Append rows. If ``progress`` is given, retrying the last append is a no-op."""
        if progress is None or not self.has_applied(progress):
            self._publish(
                [self._write(rows)], progress=progress, highest_ids=highest_ids
            )

    def correct(
        self,
        rows: DataFrame,
        key_counts: Mapping[str, int],
        added: DataFrame | None = None,
        progress: int | None = None,
        highest_ids: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``rows`` by key and append ``added`` in a single commit.

        ``key_counts`` is an upper bound on the number of upserted keys in each partition.
        """
        dfs = [rows] if added is None else [rows, added]
        writes = run_concurrently(
            self.spark, *(lambda df=df: self._write(df) for df in dfs)
        )
        corrections = {
            path: key_counts[partition] for partition, path in writes[0].items()
        }
        self._publish(
            writes, corrections=corrections, progress=progress, highest_ids=highest_ids
        )

    def overwrite(self, rows: DataFrame, progress: int | None = None) -> None:
        self.replace(self.labels(), rows, progress)

    def replace(
        self, partitions: Iterable[str], rows: DataFrame, progress: int | None = None
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``, which may belong to any partition."""
        truncated = {
            partition: []
            for partition in partitions
            if partition in self.commit.folders
        }
        self._publish([self._write(rows)], truncated, progress=progress)

    def rearrange(
        self, files_by_partition: Mapping[str, set[str]], rows: DataFrame
    ) -> None:
        """Rewrite the rows of the given files without recording a data change."""
        retained = {partition: [] for partition in files_by_partition}
        for partition, dropped in files_by_partition.items():
            for path in self._names([partition]):
                files = {file for file, _ in self._files(path)}
                retained[partition] += (
                    [path] if files.isdisjoint(dropped) else sorted(files - dropped)
                )
        self._publish([self._write(rows)], retained, same_rows=True)

    def superseded_files(self) -> list[str]:
        """List data files not referenced by this version, including those of in-progress writes."""
        return [(self._data / file).path for file in self._superseded()]

    def discard_own_superseded(self) -> None:
        """Delete superseded files written by this process. Reads of old snapshots may then fail."""
        for file in self._superseded():
            if file.partition("/")[0] in _OWN_WRITES:
                (self._data / file).remove_file()

    def _superseded(self) -> list[str]:
        in_use = set(self._names())
        on_disk = {
            path
            for write in self._data.names()
            for path in self._folders_of(write).values()
        }
        return sorted(
            {file for path in on_disk - in_use for file, _ in self._files(path)}
            - in_use
        )

    def _names(self, partitions: Iterable[str] | None = None) -> list[str]:
        folders = self.commit.folders
        selected = folders if partitions is None else set(partitions)
        return [
            path
            for partition in sorted(selected)
            for path in folders.get(partition, [])
        ]

    def _split(
        self, version: int, partitions: Iterable[str]
    ) -> tuple[list[str], list[str]]:
        """Split data paths into those written at or before ``version`` and those written after."""
        paths = self._names(partitions)
        bound = f"write={_next_version_prefix(version)}"
        return [path for path in paths if path < bound], [
            path for path in paths if path >= bound
        ]

    def _files(self, path: str) -> list[tuple[str, int]]:
        folder = path.rpartition("/")[0] if "=" not in path.rpartition("/")[2] else path
        sizes = (self._data / path).file_sizes().items()
        return [
            (f"{folder}/{file}", size)
            for file, size in sizes
            if file.endswith(".parquet")
        ]

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read all rows under ``names``, including superseded rows, with a ``write`` ID column."""
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        df = reader.parquet(*((self._data / name).path for name in names))
        if self.partition_by:
            df = df.withColumn(self.partition_by, coalesce(self.partition_by, lit("")))
        return df

    def _rows_of_keys(
        self, names: Sequence[str], batch: DataFrame, count: int
    ) -> DataFrame:
        return self._current_rows(
            names,
            names,
            lambda paths: prefilter_by_batch_keys(
                self._scan(paths), batch, self.key, count
            ),
        )

    def _latest_corrections(self, names: Sequence[str], scan: _Scan) -> DataFrame:
        counts = {
            name: count
            for name, count in self.commit.corrections.items()
            if name in names
        }
        latest_df = (
            scan(list(counts)).groupBy(*self.key).agg(F.max("write").alias("_latest"))
        )
        return broadcast_if_small(latest_df, sum(counts.values()))

    def _current_rows(
        self, names: Sequence[str], snapshot_paths: Sequence[str], scan: _Scan
    ) -> DataFrame:
        """Read ``names``, excluding rows superseded by corrections in ``snapshot_paths``.

        Only files older than a correction in the same partition need a join.
        """
        if not names:
            return empty_dataframe(self.spark, self.schema)
        corrections = sorted(self.commit.corrections.keys() & set(snapshot_paths))
        last_corrected = {
            _parse_partition_folder(name): _parse_version(name) for name in corrections
        }
        older, newer = [], []
        for name in names:
            is_older = _parse_version(name) < last_corrected.get(
                _parse_partition_folder(name), ""
            )
            (older if is_older else newer).append(name)
        dfs = [scan(newer)] if newer else []
        if older:
            joined_df = join_lookup(
                scan(older),
                self._latest_corrections(snapshot_paths, scan),
                self.key,
                "left",
            )
            dfs.append(
                joined_df.filter(isnull("_latest") | (col("write") >= col("_latest")))
            )
        first, *rest = (df.select(*self.schema.names) for df in dfs)
        return first.union(*rest) if rest else first

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        write_folder = (
            f"write={_next_version_prefix(self.commit.version)}-{uuid.uuid4().hex}"
        )
        sort_columns = [
            column for column in (self.partition_by, self.sort_by) if column
        ]
        rows = self._conform(rows)
        sorted_df = rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        path = (self._data / write_folder).path
        sorted_df.write.parquet(
            path, partitionBy=self.partition_by, compression=_COMPRESSION
        )
        _OWN_WRITES.add(write_folder)
        return self._folders_of(write_folder)

    def _folders_of(self, write_folder: str) -> dict[str, str]:
        if not self.partition_by:
            return {"": write_folder}
        names = (name for name in (self._data / write_folder).names() if "=" in name)
        return {
            unescape_partition_value(name.partition("=")[2]): f"{write_folder}/{name}"
            for name in names
        }

    def _publish(
        self,
        writes: Sequence[Mapping[str, str]],
        retained: Mapping[str, list[str]] | None = None,
        corrections: Mapping[str, int] | None = None,
        progress: int | None = None,
        highest_ids: Mapping[str, int] | None = None,
        same_rows: bool = False,
    ) -> None:
        """Commit ``writes`` after limiting each partition in ``retained`` to its listed paths."""
        previous = self.commit
        version = self.commit.version + 1
        retained = retained or {}
        folders = {**previous.folders, **retained}
        for partition, path in (entry for write in writes for entry in write.items()):
            folders[partition] = [*folders.get(partition, []), path]
        in_use = {path for paths in folders.values() for path in paths}
        changed = set() if same_rows else set(retained).union(*writes)
        active_corrections = {
            path: count
            for path, count in previous.corrections.items()
            if path in in_use
        }
        valid_max_ids = {
            partition: max_id
            for partition, max_id in previous.highest_ids.items()
            if partition not in changed
        }
        new_commit = Commit(
            version,
            {partition: paths for partition, paths in folders.items() if paths},
            {**active_corrections, **(corrections or {})},
            previous.changed_in | dict.fromkeys(changed, version),
            previous.rewritten_in | dict.fromkeys(retained, version),
            {**valid_max_ids, **(highest_ids or {})},
            previous.progress if progress is None else progress,
            {
                "schema": self.schema.toDDL(),
                "partition_by": self.partition_by,
                "sort_by": self.sort_by,
                "key": self.key,
            },
        )
        commit_file = self.location / _COMMITS_FOLDER / f"{version:010d}.json"
        try:
            commit_file.publish_text(json.dumps(asdict(new_commit)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote to {self.location.path}"
            ) from error
        self.commit = new_commit
