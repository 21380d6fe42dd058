"""Extract typed columns from the replica's JSON payloads.

Reading and parsing payloads would dominate the cost of building a mart. The warehouse replica
therefore stores the fields that marts need in a ``parsed`` column, so each payload is parsed at
most once, on write. External replicas lack this column and are parsed on read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, inline_outer, lit, struct

from sojourn.functions.fingerprints import fingerprint
from sojourn.functions.json_values import field_text, text_array, with_fields
from sojourn.functions.times import duration_seconds, parse_timestamp, strict_timestamp
from sojourn.schemas import LIST_FIELDS, PARSED_FIELDS, TIME_FIELDS

_SOURCE_TYPES = {
    ("user_id", "bigint"),
    ("device", "string"),
    ("start_time", "timestamp_ntz"),
    ("end_time", "timestamp_ntz"),
}


def unpack(replica: DataFrame, *field_names: str, strict: bool = False) -> DataFrame:
    """Replace ``data`` with the requested payload fields.

    Timestamps and arrays are typed, and null if unparseable; with ``strict``, an invalid timestamp
    fails the query. All other fields are strings, so user IDs ``7`` and ``"7"`` are equal but
    ``7.0`` is distinct. Adds ``seconds`` when both timestamps are requested.
    """
    if (
        "parsed" in replica.columns
        and set(field_names) <= set(PARSED_FIELDS)
        and not strict
    ):
        df = replica.select("*", *(f"parsed.{name}" for name in field_names))
    else:
        df = _parse(replica, field_names, strict)
    if set(TIME_FIELDS) <= set(field_names):
        df = df.withColumn("seconds", duration_seconds(*map(col, TIME_FIELDS)))
    return df.drop("data", "parsed")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of the partition date and payload if the column is missing."""
    if "fingerprint" in df.columns:
        return df
    return df.withColumn("fingerprint", fingerprint("partition_date", "data"))


def with_stored_columns(df: DataFrame) -> DataFrame:
    """Add ``parsed``, ``fingerprint`` and a null ``batch_no`` if they are missing."""
    if "parsed" not in df.columns:
        parsed_df = _parse(df, PARSED_FIELDS, strict=False)
        df = parsed_df.select(*df.columns, struct(*PARSED_FIELDS).alias("parsed"))
    df = with_fingerprint(df)
    if "batch_no" not in df.columns:
        df = df.withColumn("batch_no", lit(None).cast("int"))
    return df


def parsed_from_source(documents: DataFrame) -> list[Column]:
    """Build ``parsed`` from typed source columns, or return an empty list on a schema mismatch."""
    if not _SOURCE_TYPES <= set(documents.dtypes):
        return []
    user_id_str = col("user_id").cast("string").alias("user_id")
    return [struct(user_id_str, "device", *TIME_FIELDS).alias("parsed")]


def _parse(df: DataFrame, field_names: Sequence[str], strict: bool) -> DataFrame:
    columns = [_typed_field(name, strict).alias(name) for name in field_names]
    if strict:
        # A generator forces evaluation of every field. Otherwise a null end time would
        # short-circuit validation of the start time.
        columns = [inline_outer(array(struct(*columns)))]
    time_fields = [name for name in field_names if name in TIME_FIELDS]
    return with_fields(df, "data", field_names, time_fields).select(
        *df.columns, *columns
    )


def _typed_field(name: str, strict: bool) -> Column:
    value = col("fields")[name]
    if name in TIME_FIELDS and strict:
        error_template = f"{name} of row %d in %s is '%s'"
        return strict_timestamp(
            value,
            format_string(error_template, "id", "partition_month", field_text(value)),
        )
    if name in TIME_FIELDS:
        return parse_timestamp(value)
    return text_array(value) if name in LIST_FIELDS else field_text(value)
