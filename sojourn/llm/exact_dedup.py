"""Exact deduplication with an extendible hash index on shared storage, using only Spark built-ins.

A text's *key* is its hash. The leading bits of the key select a *directory* slot, which points to a
*bucket*. While a bucket overflows, the directory doubles and that bucket splits on its next bit;
the others keep their local depth and span two slots (Fagin et al., "Extendible Hashing", 1979).
Each task handles a range of slots, and therefore of keys. It compares texts with the same key byte
for byte and resolves collisions by chaining, so a hash match alone never makes a duplicate.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    max_by,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sojourn.llm.runtime import (
    quoted,
    materialize,
    materialize_and_count,
    materialize_with_totals,
    text_or_empty,
)
from sojourn.operators.joins import join_lookup
from sojourn.runtime import scratch_folder
from sojourn.sources.files import Location

_KEY_BITS = 62

# Caps the size of the broadcast directory. At 100 TB, each bucket then holds about 100 MB.
_MAX_DEPTH = 20

_BUCKET_BYTES = 128 << 20
_MIN_BUCKET_BYTES = 256 << 10
_BYTES_PER_ROW = 64

# Written last as a commit marker: a folder without it is not a valid index.
_MANIFEST = "manifest.json"

TextHash = Callable[[Column], Column]


def _hash_key(text_hash: TextHash) -> Column:
    return shiftrightunsigned(text_hash(text_or_empty()), 64 - _KEY_BITS).alias("key")


def _estimate_row_bytes() -> Column:
    return (octet_length(text_or_empty()).cast("long") + _BYTES_PER_ROW).alias("bytes")


def _directory_slot(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth)


@dataclass(frozen=True)
class Directory:
    """A hash directory with ``2 ** depth`` rows of ``(slot, local_depth, bucket, crowded)``.

    A bucket's id is its first slot. ``crowded`` flags skewed buckets, whose duplicates alone exceed
    the bucket capacity.
    """

    slots: DataFrame
    depth: int
    has_crowded: bool

    @classmethod
    def even(cls, spark: SparkSession, depth: int) -> "Directory":
        """Create a directory with one bucket per slot."""
        slots_df = spark.range(1 << depth, numPartitions=1).toDF("slot")
        columns = {
            "local_depth": lit(depth),
            "bucket": col("slot"),
            "crowded": lit(False),
        }
        return cls(slots_df.withColumns(columns), depth, False)

    def route(self, df: DataFrame) -> DataFrame:
        """Add ``bucket`` and ``crowded`` columns based on each row's ``key``."""
        slots_df = broadcast(self.slots.select("slot", "bucket", "crowded"))
        return (
            df.withColumn("slot", _directory_slot(self.depth))
            .join(slots_df, "slot")
            .drop("slot")
        )


@dataclass(frozen=True)
class StoredIndex:
    """A persisted index with one entry per distinct text, partitioned by bucket.

    Each entry has ``key``, ``link`` (its position in the key's collision chain), ``text``,
    ``text_sha256``, ``group_size``, and the retained row's id (``keep_id``) and columns (``row``).
    """

    directory: Directory
    entries: DataFrame
    text_hash: TextHash

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up documents by exact text match; unmatched documents get null result columns."""
        probe_df = docs.select(
            "doc_id", _hash_key(self.text_hash), text_or_empty().alias("text")
        )
        routed_df = self.directory.route(probe_df)
        return _select_dedup_results(
            join_lookup(routed_df, self.entries, ["bucket", "key", "text"], "left")
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents: exactly one full row per distinct text."""
        row = col("row").withField("text", when(col("row.text"), col("text")))
        return self.entries.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class TextIndex(StoredIndex):
    """An index together with the newly inserted ``docs`` and their hash ``keys``."""

    docs: DataFrame
    keys: DataFrame

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

        Texts were already compared on insert, so only keys with hash collisions are rechecked.
        """
        entries_df = self.entries.drop("text", "row")
        collision_keys_df, collision_count = materialize_and_count(
            entries_df.filter(col("link") == 1).select("key")
        )
        if not collision_count:
            return _select_dedup_results(join_lookup(self.keys, entries_df, "key"))
        non_colliding_df = join_lookup(self.keys, collision_keys_df, "key", "left_anti")
        keyed_df = self.docs.select("doc_id", "text", _hash_key(self.text_hash))
        colliding_df = join_lookup(keyed_df, collision_keys_df, "key", "left_semi")
        return _select_dedup_results(
            join_lookup(non_colliding_df, entries_df, "key")
        ).union(self.find(colliding_df))


def _select_dedup_results(matched_df: DataFrame) -> DataFrame:
    is_kept = when(isnotnull("group_size"), equal_null("doc_id", "keep_id"))
    return matched_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def open_index(
    spark: SparkSession, folder: str, text_hash: TextHash = xxhash64
) -> StoredIndex:
    """Load the index that ``index_texts`` wrote to ``folder``. Requires the same ``text_hash``."""
    manifest = Location(spark, folder) / _MANIFEST
    if not manifest.exists():
        raise FileNotFoundError(f"{folder} holds no finished index")
    metadata = json.loads(manifest.read_text())
    slots_df = spark.read.parquet(f"{folder}/directory")
    entries_df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        f"{folder}/buckets"
    )
    return StoredIndex(
        Directory(slots_df, metadata["depth"], metadata["crowded"]),
        entries_df,
        text_hash,
    )


def index_texts(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = _BUCKET_BYTES,
    text_hash: TextHash = xxhash64,
    earlier: StoredIndex | None = None,
) -> TextIndex:
    """Index the texts of ``docs`` in a new ``folder``, by default under the shared scratch folder.

    Among identical texts, the row with the largest ``doc_id`` is retained; null ids sort lowest.
    Null text is treated as empty. Duplicate rows count toward ``group_size``; duplicates of the
    retained row are all reported as kept but stored once. Other columns pass through unchanged,
    regardless of their names. Empty input produces an empty index.

    Given an ``earlier`` index of rows with the same columns, the new index includes its entries and
    grows from its directory. The entries are copied, so existing readers are unaffected.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark)
    keys_df = materialize(
        docs.select("doc_id", _hash_key(text_hash), _estimate_row_bytes())
    )
    sizes_df = keys_df.drop("doc_id")
    incoming_df = _to_index_entries(docs, text_hash)
    if earlier:
        existing_df = earlier.entries.select(
            _hash_key(text_hash), "text", "row", "group_size"
        )
        sizes_df = sizes_df.union(existing_df.select("key", _estimate_row_bytes()))
        incoming_df = incoming_df.unionByName(existing_df)
    slot_sizes_df, totals = materialize_with_totals(
        _max_depth_slot_sizes(sizes_df), bytes=zeroifnull(F.sum("stored"))
    )

    # Use smaller buckets for a small corpus so that every task has work.
    bytes_per_partition = totals["bytes"] // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    capacity = min(bucket_bytes, max(bytes_per_partition, _MIN_BUCKET_BYTES))
    num_partitions = min(max(1, totals["bytes"] // capacity), 1 << _MAX_DEPTH)
    initial_directory = (
        earlier.directory
        if earlier
        else Directory.even(spark, num_partitions.bit_length() - 1)
    )
    directory = _grow_directory(initial_directory, slot_sizes_df, capacity)

    entries_df = _insert_entries(
        directory.route(incoming_df), directory, num_partitions
    )
    entries_df.write.partitionBy("bucket").parquet(f"{folder}/buckets")
    directory.slots.write.parquet(f"{folder}/directory")
    schema = entries_df.schema
    metadata = {"depth": directory.depth, "crowded": directory.has_crowded}
    manifest = Location(spark, folder) / _MANIFEST
    manifest.publish_text(json.dumps(metadata | {"schema": schema.jsonValue()}))
    stored_df = spark.read.schema(schema).parquet(f"{folder}/buckets")
    return TextIndex(directory, stored_df, text_hash, docs, keys_df)


def _to_index_entries(docs: DataFrame, text_hash: TextHash) -> DataFrame:
    # To avoid storing the text twice, replace it in the row struct with a not-null flag.
    row = struct(*map(quoted, docs.columns)).withField("text", isnotnull("text"))
    return docs.select(
        _hash_key(text_hash),
        text_or_empty().alias("text"),
        row.alias("row"),
        lit(1).cast("long").alias("group_size"),
    )


def _max_depth_slot_sizes(keys_df: DataFrame) -> DataFrame:
    """Return the bytes of distinct texts, the largest text and all rows per slot at max depth."""
    key_sizes_df = keys_df.groupBy("key").agg(
        F.max("bytes").alias("bytes"), F.sum("bytes").alias("sent")
    )
    return key_sizes_df.groupBy(_directory_slot(_MAX_DEPTH).alias("slot")).agg(
        F.min("key").alias("key"),
        F.sum("bytes").alias("stored"),
        F.max("bytes").alias("largest"),
        F.sum("sent").alias("sent"),
    )


def _grow_directory(
    directory: Directory, slot_sizes_df: DataFrame, capacity: int
) -> Directory:
    """Split buckets, doubling the directory as needed, until none below max depth overflows.

    A bucket's largest text is excluded from its size, since splitting cannot make it fit. A bucket
    that spans multiple slots splits without doubling the directory.
    """
    slots_df = directory.slots.select("slot", "local_depth")
    depth = directory.depth
    should_split = col("overfull") & (col("local_depth") < _MAX_DEPTH)
    while True:
        slots_per_bucket = F.pow(2, depth - col("local_depth")).cast("long")
        slots_df = slots_df.withColumn(
            "bucket", col("slot") - col("slot") % slots_per_bucket
        )
        bucket_flags_df = (
            slot_sizes_df.withColumn("slot", _directory_slot(depth))
            .join(broadcast(slots_df), "slot")
            .groupBy("bucket")
            .agg(
                (F.sum("stored") - F.max("largest") > capacity).alias("overfull"),
                (F.sum("sent") - F.sum("stored") > capacity).alias("crowded"),
            )
        )
        slots_df, stats = materialize_with_totals(
            slots_df.join(broadcast(bucket_flags_df), "bucket", "left").fillna(False),
            deepest=F.max(when(should_split, col("local_depth"))),
            crowded=bool_or("crowded"),
        )
        if stats["deepest"] is None:
            return Directory(slots_df.drop("overfull"), depth, stats["crowded"])
        new_local_depth = col("local_depth") + should_split.cast("int")
        slots_df = slots_df.select("slot", new_local_depth.alias("local_depth"))
        if stats["deepest"] == depth:
            depth += 1
            child_slots = array(2 * col("slot"), 2 * col("slot") + 1)
            slots_df = slots_df.withColumn("slot", explode(child_slots))


def _merge_duplicate_texts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "text").agg(
        max_by("row", struct("row.doc_id")).alias("row"),
        F.sum("group_size").alias("group_size"),
    )


def _insert_entries(
    routed_df: DataFrame, directory: Directory, num_partitions: int
) -> DataFrame:
    """Repartition rows by bucket range, deduplicate texts and chain hash collisions."""
    incoming_df = routed_df.filter(~col("crowded")).drop("crowded")
    if directory.has_crowded:
        # Pre-aggregate skewed buckets map-side so no partition receives a huge duplicate group.
        preaggregated_df = _merge_duplicate_texts(
            routed_df.filter("crowded"), "bucket", "key"
        )
        incoming_df = incoming_df.unionByName(preaggregated_df)
    partition_id = shiftright(col("bucket") * num_partitions, directory.depth).cast(
        "int"
    )
    partitioned_df = incoming_df.withColumn("owner", partition_id).repartitionById(
        num_partitions, col("owner")
    )
    chain_window = Window.partitionBy("bucket", "key", "owner").orderBy("text")
    return _merge_duplicate_texts(partitioned_df, "bucket", "key", "owner").select(
        "key",
        (row_number().over(chain_window) - 1).alias("link"),
        "text",
        sha2("text", 256).alias("text_sha256"),
        "group_size",
        col("row.doc_id").alias("keep_id"),
        "row",
        "bucket",
    )
