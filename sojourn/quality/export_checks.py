"""Profile a schemaless export and report what replication would keep or drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    posexplode_outer,
    when,
    zeroifnull,
)

from sojourn.functions.json_values import (
    field_text,
    json_type,
    with_fields,
    with_members,
)
from sojourn.functions.times import duration_seconds, parse_timestamp, time_status
from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.staging import inspect_lines, stage_counters, validate_lines
from sojourn.runtime import materialise
from sojourn.schemas import TIME_FIELDS


def stage_counts(lines: DataFrame) -> DataFrame:
    """Return one row counting all input lines by the stage that would keep or drop them."""
    return validate_lines(inspect_lines(lines).drop("doc", "raw_date")).agg(
        *stage_counters()
    )


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """Parse each document's timestamps, with a status explaining any null result."""
    raw_start, raw_end = (col("fields")[name] for name in TIME_FIELDS)
    start, end = map(col, TIME_FIELDS)
    return (
        with_fields(lines, "doc", times=TIME_FIELDS)
        .filter(isnotnull("fields"))
        .withColumn("start_time", parse_timestamp(raw_start))
        .withColumn("end_time", parse_timestamp(raw_end))
        .select(
            "seq",
            start,
            end,
            time_status(raw_start, start).alias("start_status"),
            time_status(raw_end, end).alias("end_status"),
            duration_seconds(start, end).cast("double").alias("duration_seconds"),
        )
    )


def rejected_dates(lines: DataFrame) -> DataFrame:
    """Return sessions rejected because their first record has no valid date.

    ``first_valid_seq`` identifies the first duplicate with a valid date, if any.
    """
    date = col("partition_date")
    keyed = (
        inspect_lines(lines).filter(isnotnull("session_id")).drop("doc", "is_broken")
    )
    first_valid_seq = F.min(when(date.isNotNull(), col("seq")))
    return (
        deduplicate_by_key(keyed, ["session_id"], first_valid_seq=first_valid_seq)
        .filter(date.isNull())
        .select(
            "session_id",
            "seq",
            col("raw_date").alias("raw_value"),
            time_status(col("raw_date"), date).alias("reason"),
            "first_valid_seq",
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count documents by top-level field and JSON type."""
    documents = with_members(lines, "doc").filter(isnotnull("members"))
    members = documents.select(
        "seq", posexplode_outer("members").alias("index", "member")
    )
    # Count each document once in the total: at index 0, or at the null index if it is empty.
    is_first_member = zeroifnull("index") == 0
    profile = materialise(
        members.groupBy(
            field_text(col("member.key")).alias("field_name"),
            json_type(col("member.value")).alias("json_type"),
        ).agg(
            count("*").alias("documents"),
            count_if(is_first_member).alias("opened"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    share = col("documents") / profile.agg(F.sum("opened")).scalar()
    return profile.filter(isnotnull("field_name")).select(
        "field_name",
        "json_type",
        "documents",
        share.alias("share"),
        "first_seq",
        "last_seq",
    )
