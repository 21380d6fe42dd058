"""Read and write session documents as JSON Lines, Parquet, or via a document store connector."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    raise_error,
    xxhash64,
)

from sojourn import schemas
from sojourn.errors import ConfigurationError
from sojourn.functions.json_values import LOSSLESS_JSON
from sojourn.operators.ordering import with_sort_position

# Fail on records that do not match the schema instead of silently loading nulls.
_JSON_READ_OPTIONS = {"mode": "FAILFAST"}

# Document-oriented formats, which store object_id as _id.
_DOCUMENT_FORMATS = ("json", "mongodb")

_LINES_PER_FILE = 100_000


def read_collection(
    spark: SparkSession,
    path: str | None,
    file_format: str = "json",
    schema: str = schemas.SESSIONS,
    options: Mapping[str, str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read a typed collection with an explicit schema. Connectors do not require ``path``."""
    if not path and not options:
        raise ConfigurationError(
            "a collection needs a path, or the options of a connector"
        )
    if file_format in _DOCUMENT_FORMATS:
        schema = re.sub(r"\bobject_id\b", "_id", schema)
    options = {
        **(_JSON_READ_OPTIONS if file_format == "json" else {}),
        **(options or {}),
    }
    reader = spark.readStream if streaming else spark.read
    return reader.load(path, file_format, schema, **options).withColumnRenamed(
        "_id", "object_id"
    )


def append_to_collection(
    documents: DataFrame,
    path: str | None,
    file_format: str = "json",
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Append documents, preserving nulls and microsecond precision. Existing files are kept."""
    if file_format in _DOCUMENT_FORMATS:
        documents = documents.withColumnRenamed("object_id", "_id")
    options = {**(LOSSLESS_JSON if file_format == "json" else {}), **(options or {})}
    documents.write.save(path, file_format, "append", partition_by, **options)


def require_seq(documents: DataFrame) -> DataFrame:
    """Fail at read time on a null ``seq``, since deduplication cannot order such a document."""
    missing_seq_error = raise_error(
        "a document has no seq; order such a source by its ids"
    )
    return documents.withColumn("seq", coalesce("seq", missing_seq_error))


def with_insertion_seq(documents: DataFrame) -> DataFrame:
    """Derive ``seq`` for a source without one from ids prefixed with the insertion time."""
    documents = documents.drop("seq")
    return with_sort_position(
        documents, ["object_id", xxhash64(*documents.columns)], "seq"
    )


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Export raw lines with their position as JSON Lines: ``{"seq": 1, "doc": "<line>"}``.

    Gzip files are not splittable and are each read by one task, so records per file are capped.
    """
    writer = lines.select("seq", "doc").write.option(
        "maxRecordsPerFile", _LINES_PER_FILE
    )
    writer.json(path, compression="gzip")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_numbered_lines``."""
    return spark.read.json(path, schemas.LINES, **_JSON_READ_OPTIONS)


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with one raw document per line, assigning ``seq`` by file path, then line."""
    lines = spark.read.text(path).select(
        col("value").alias("doc"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    ordered = with_sort_position(
        lines, ["file_path", "file_block_start", "line"], "seq"
    )
    return ordered.select("seq", "doc")
