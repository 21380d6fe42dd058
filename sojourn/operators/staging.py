"""The transform stage of replication: convert source documents into rows ready to load.

A *staged* table holds the first record for each key, plus every document with a null key:

    seq, session_id, partition_date, partition_month
    data      the full document as JSON
    parsed    the fields used by the marts, if the source is typed
    copies    the number of source rows this row represents
    reason    the reject reason (broken, keyless or undated), or null if loadable

Deduplication runs before date validation, so if a key's first record has no date, the key is
rejected even when a later duplicate has one.

Payloads dominate row size, so deduplication and ID assignment can also run on *stubs*: rows with
a ``fingerprint`` in place of the payload. ``with_payloads`` reattaches the payloads afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    isnull,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from sojourn.functions.json_values import (
    JSON_STRING,
    field_text,
    json_literal,
    json_string,
    to_payload,
    with_fields,
    with_members,
)
from sojourn.functions.measures import sum_where
from sojourn.functions.months import month_label
from sojourn.functions.times import from_micros, parse_timestamp
from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.payloads import parsed_from_source, with_fingerprint
from sojourn.schemas import DATE_FIELD, KEY_FIELD, REPLICA_KEY

BROKEN = "broken"
KEYLESS = "keyless"
UNDATED = "undated"

# Source types. Each has its own row numbering, so their rejected rows are tracked separately.
WHOLE_COLLECTION = "collection"
EXPORT = "export"
CHANGE_FEED = "changes"

# Ingestion metadata columns, excluded from the document payload.
_INGESTION_COLUMNS = ("seq", "batch_no", "copies")

# Composite key that matches a stub to its payload. Rows sharing this key are exact duplicates.
_PAYLOAD_LOOKUP_KEY = ("partition_month", "partition_date", "seq", "fingerprint")
_PAYLOAD_COLUMNS = ("session_id", "data", "parsed")

# Extended JSON ObjectId, as written by exports: {"$oid": "..."}.
_OID_PATTERN = rf'\{{\s*"\$oid"\s*:\s*({JSON_STRING})\s*\}}'
_LEADING_OID_PATTERN = rf'^(\s*\{{\s*"_id"\s*:\s*){_OID_PATTERN}'

# Extended JSON date: {"$date": "<ISO text>"} or {"$date": {"$numberLong": "<milliseconds>"}}.
_EPOCH_MILLIS_PATTERN = r'\{\s*"\$numberLong"\s*:\s*"(-?\d{1,15})"\s*\}'
_EXTENDED_JSON_DATE_PATTERN = (
    rf'\{{\s*"\$date"\s*:\s*(?:({JSON_STRING})|{_EPOCH_MILLIS_PATTERN})\s*\}}'
)


def with_partition_date(
    documents: DataFrame, date_field: str = DATE_FIELD
) -> DataFrame:
    """Derive ``partition_date`` from ``date_field``; null if it is not a valid date or timestamp."""
    value = col(date_field)
    value_type = documents.schema[date_field].dataType
    if isinstance(value_type, StringType):
        value = parse_timestamp(value)
    elif not isinstance(value_type, (DateType, TimestampNTZType, TimestampType)):
        value = lit(None)
    return documents.withColumn("partition_date", value.cast("date"))


def deduplicate_documents(
    collection: DataFrame, key: str = KEY_FIELD, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first document per key and count its ``copies``; null keys form a single group."""
    return deduplicate_by_key(collection, [*scope, key], copies=count("*"))


def _deduplicate_non_null_keys(
    df: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Like ``deduplicate_documents``, but documents with null keys are not treated as duplicates."""
    tagged_df = df.withColumn("_keyless_seq", when(col(key).isNull(), col("seq")))
    return deduplicate_documents(tagged_df, key, [*scope, "_keyless_seq"]).drop(
        "_keyless_seq"
    )


def _with_month_and_reject_reason(df: DataFrame, is_malformed: Column) -> DataFrame:
    reason = (
        when(is_malformed, BROKEN)
        .when(col("session_id").isNull(), KEYLESS)
        .when(col("partition_date").isNull(), UNDATED)
    )
    return df.withColumns(
        {"partition_month": month_label(col("partition_date")), "reason": reason}
    )


def to_envelope(
    documents: DataFrame, key: str = KEY_FIELD, date_field: str = DATE_FIELD
) -> DataFrame:
    """Convert typed documents to the staging schema without deduplicating."""
    dated_df = with_partition_date(documents, date_field)
    payload_cols = [
        col(name).cast("string").alias("_id") if name == "object_id" else name
        for name in dated_df.columns
        if name not in _INGESTION_COLUMNS
    ]
    envelopes = dated_df.select(
        *(name for name in _INGESTION_COLUMNS if name in dated_df.columns),
        col(key).cast("string").alias("session_id"),
        "partition_date",
        to_payload(*payload_cols).alias("data"),
        *parsed_from_source(dated_df),
    )
    return _with_month_and_reject_reason(envelopes, lit(False))


def stage_sessions(
    collection: DataFrame, key: str = KEY_FIELD, date_field: str = DATE_FIELD
) -> DataFrame:
    """Deduplicate and stage a typed collection."""
    return to_envelope(_deduplicate_non_null_keys(collection, key), key, date_field)


def to_stubs(envelopes: DataFrame) -> DataFrame:
    """Project each row to its key and the fixed-width columns required by ``stage_stubs``."""
    is_malformed = col("reason").eqNullSafe(BROKEN).alias("is_broken")
    columns = ("seq", "session_id", "partition_date", "fingerprint", is_malformed)
    return with_fingerprint(envelopes).select(*columns)


def stage_stubs(stubs: DataFrame) -> DataFrame:
    """Stage selected rows from ``to_stubs`` that already have a ``copies`` count."""
    return _with_month_and_reject_reason(stubs, col("is_broken")).drop("is_broken")


def stage_deduplicated_stubs(envelopes: DataFrame) -> DataFrame:
    """Convert envelopes to stubs, then deduplicate and stage them."""
    return stage_stubs(_deduplicate_non_null_keys(to_stubs(envelopes), "session_id"))


def with_payloads(stubs: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Attach the key and payload from the matching row in ``envelopes`` to each stub.

    The inputs are unioned and sorted so that each stub follows its payload. Unlike a join, this
    single shuffle also leaves the result evenly range-partitioned by month and date, ready to write.
    """
    payload_cols = [name for name in _PAYLOAD_COLUMNS if name in envelopes.columns]
    metadata_df = stubs.drop(*_PAYLOAD_COLUMNS)
    payloads_df = with_fingerprint(envelopes).select(
        *_PAYLOAD_LOOKUP_KEY, struct(*payload_cols).alias("_payload")
    )
    key_window = Window.partitionBy(*_PAYLOAD_LOOKUP_KEY).orderBy("_is_stub")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        payloads_df.unionByName(metadata_df, allowMissingColumns=True)
        .repartitionByRange(*_PAYLOAD_LOOKUP_KEY)
        .withColumn("_is_stub", isnull("_payload"))
        .withColumn("_payload", first("_payload").over(running_window))
        .filter("_is_stub")
        .select(*metadata_df.columns, "_payload.*")
    )


def stage_batches(changes: DataFrame) -> DataFrame:
    """Stage each ``batch_no`` of a change feed independently."""
    return to_envelope(_deduplicate_non_null_keys(changes, KEY_FIELD, ["batch_no"]))


def collapse_batches(batches: DataFrame) -> DataFrame:
    """Merge the loadable rows of several batches as if they were upserted in order.

    Each session takes the values from its latest batch but keeps the ``seq`` from its first,
    because IDs are assigned in ``seq`` order.
    """
    first_seq = min_by("seq", "batch_no")
    latest_df = deduplicate_by_key(
        batches, REPLICA_KEY, order=bitwise_not("batch_no"), _first_seq=first_seq
    )
    return latest_df.drop("seq").withColumnRenamed("_first_seq", "seq")


def inspect_lines(
    lines: DataFrame, key: str = KEY_FIELD, date_field: str = DATE_FIELD
) -> DataFrame:
    """Add ``is_broken``, ``session_id``, ``raw_date`` and ``partition_date`` to raw lines."""
    fields = col("fields")
    return with_fields(lines, "doc", texts=[key], times=[date_field]).select(
        *lines.columns,
        fields.isNull().alias("is_broken"),
        field_text(fields[key]).alias("session_id"),
        field_text(fields[date_field]).alias("raw_date"),
        parse_timestamp(fields[date_field]).cast("date").alias("partition_date"),
    )


def validate_lines(inspected_df: DataFrame) -> DataFrame:
    """Deduplicate and stage inspected lines without building payloads."""
    return _with_month_and_reject_reason(
        _deduplicate_non_null_keys(inspected_df, "session_id"), col("is_broken")
    )


def _normalise_json_dates(line: Column) -> Column:
    """Replace Extended JSON dates in a line with strings, formatting epoch milliseconds as UTC."""

    def format_date(date_match: Column) -> Column:
        iso_text, epoch_millis = (
            regexp_extract(date_match, _EXTENDED_JSON_DATE_PATTERN, group)
            for group in (1, 2)
        )
        timestamp = from_micros(epoch_millis.try_cast("bigint") * 1000).cast("string")
        return coalesce(
            concat(lit('"'), translate(timestamp, " ", "T"), lit('Z"')), iso_text
        )

    timestamps = transform(
        regexp_extract_all(line, lit(_EXTENDED_JSON_DATE_PATTERN), 0), format_date
    )
    segments = zip_with(
        split(line, _EXTENDED_JSON_DATE_PATTERN),
        timestamps,
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(segments, "")


def stage_lines(
    lines: DataFrame,
    key: str = KEY_FIELD,
    date_field: str = DATE_FIELD,
    native_dates: bool = False,
) -> DataFrame:
    """Stage schemaless JSON lines. Rejected lines keep their input text.

    The payload is the full document, including unknown fields, with an exported ``_id`` unwrapped
    and ``partition_date`` set. Most lines only need a string edit at each end. A line is parsed
    and reserialised only if it may contain ``$oid`` or ``partition_date`` elsewhere.

    With ``native_dates``, Extended JSON dates at any depth are first converted to strings.
    """
    return _with_line_payload(
        validate_lines(_parse_line_metadata(lines, key, date_field, native_dates))
    )


def lines_to_envelopes(
    lines: DataFrame,
    key: str = KEY_FIELD,
    date_field: str = DATE_FIELD,
    native_dates: bool = False,
) -> DataFrame:
    """Stage each line as ``stage_lines`` does, without deduplicating."""
    inspected_df = _parse_line_metadata(lines, key, date_field, native_dates)
    return _with_line_payload(
        _with_month_and_reject_reason(inspected_df, col("is_broken"))
    )


def _parse_line_metadata(
    lines: DataFrame, key: str, date_field: str, native_dates: bool
) -> DataFrame:
    if native_dates:
        lines = lines.withColumn("doc", _normalise_json_dates(col("doc")))
    return inspect_lines(lines, key, date_field).drop("raw_date")


def _with_line_payload(validated_df: DataFrame) -> DataFrame:
    unwrapped_df = validated_df.withColumn(
        "_edited", regexp_replace("doc", _LEADING_OID_PATTERN, "$1$2")
    )
    text = col("_edited")
    needs_full_parse = (
        text.contains("$oid") | text.contains("partition_date") | text.contains("\\u00")
    )
    body = coalesce(_build_payload_body(col("members")), _strip_closing_brace(text))
    payload = concat(
        body,
        lit(',"partition_date":"'),
        col("partition_date").cast("string"),
        lit('"}'),
    )
    return (
        with_members(unwrapped_df, when(needs_full_parse, text))
        .withColumn("data", when(isnull("reason"), payload).otherwise(col("doc")))
        .drop("doc", "_edited", "members", "is_broken")
    )


def _strip_closing_brace(document: Column) -> Column:
    trimmed = btrim(document, lit(" \t\r\n"))
    return left(trimmed, length(trimmed) - 1)


def _build_payload_body(members: Column) -> Column:
    """Serialise members as an unclosed JSON object, unwrapping ``_id`` and omitting ``partition_date``."""

    def serialise_member(member: Column) -> Column:
        pair = concat(
            json_string(field_text(member.key)), lit(":"), json_literal(member.value)
        )
        return regexp_replace(pair, f'^("_id":){_OID_PATTERN}', "$1$2")

    payload_members = F.filter(members, lambda member: member.key != "partition_date")
    return concat(
        lit("{"), array_join(transform(payload_members, serialise_member), ",")
    )


def filter_loadable(staged_df: DataFrame) -> DataFrame:
    return staged_df.filter(col("reason").isNull())


def get_rejected_rows(
    staged_df: DataFrame, source: str, envelopes: DataFrame | None = None
) -> DataFrame:
    """Return the rows that cannot be loaded, attaching stub payloads from ``envelopes`` if given."""
    is_rejected = col("reason").isNotNull()
    rejected_df = staged_df.filter(is_rejected)
    if envelopes is not None:
        rejected_df = with_payloads(rejected_df, envelopes.filter(is_rejected))
    return rejected_df.withColumn("source", lit(source))


def deduplicate_null_keys(staged_df: DataFrame) -> DataFrame:
    """Keep only the first document with a null key, treating null as a regular key value."""
    is_keyless = col("reason").eqNullSafe(KEYLESS)
    return staged_df.filter(~is_keyless).union(
        deduplicate_by_key(staged_df.filter(is_keyless), ["reason"])
    )


def stage_counters() -> list[Column]:
    """Return aggregates that reconcile staged rows with the source row count."""
    reason = col("reason")
    has_key = col("session_id").isNotNull()

    def count_source_rows(condition: Column) -> Column:
        return sum_where(condition, "copies")

    return [
        count_source_rows(lit(True)).alias("total_lines"),
        count_source_rows(reason == BROKEN).alias("broken"),
        count_source_rows(~reason.eqNullSafe(BROKEN)).alias("extracted"),
        count_source_rows(reason == KEYLESS).alias("keyless"),
        (count_source_rows(has_key) - count_if(has_key)).alias("surplus_copies"),
        count_if(has_key).alias("deduplicated"),
        count_if(reason == UNDATED).alias("undated"),
        count_if(reason.isNull()).alias("loaded"),
    ]
