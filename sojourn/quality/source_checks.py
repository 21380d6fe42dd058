"""Checks on the typed source collection: validation rules, duplicate keys and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    conv,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    substring,
    to_json,
    when,
)

from sojourn.functions.fingerprints import fingerprint
from sojourn.functions.times import (
    MICROS_PER_SECOND,
    add_minutes,
    duration_seconds,
    from_micros,
)
from sojourn.operators.dedup import clean_sessions
from sojourn.schemas import LIST_FIELDS, LIST_LENGTHS, SESSION_MINUTES, VALUE_FIELDS

_UUID_PATTERN = r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def session_rules() -> dict[str, Column]:
    """Return the documented session validation rules. A false or null result is a violation."""
    seconds = duration_seconds(col("start_time"), col("end_time"))
    min_minutes, max_minutes = SESSION_MINUTES
    return {
        "key_format": col("session_id").rlike(_UUID_PATTERN),
        "user_present": isnotnull("user_id"),
        "start_present": isnotnull("start_time"),
        "end_present": isnotnull("end_time"),
        "duration_range": seconds.isNull()
        | seconds.between(min_minutes * 60, max_minutes * 60),
        "page_count": array_size("pages_visited").between(*LIST_LENGTHS),
        "action_count": array_size("actions").between(*LIST_LENGTHS),
        "device_present": col("device") != "",
    }


def count_rule_violations(
    collection: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Count the violations of each rule in a single pass."""

    def summarise_rule(name: str, predicate: Column) -> Column:
        failed_seq = when(~predicate.eqNullSafe(True), col("seq"))
        return struct(
            lit(name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count(failed_seq).alias("failed_rows"),
            F.min(failed_seq).alias("first_failed_seq"),
        )

    summaries = array(
        *(summarise_rule(*rule) for rule in (rules or session_rules()).items())
    )
    return collection.agg(summaries.alias("outcomes")).select(inline("outcomes"))


def duplicate_conflicts(collection: DataFrame) -> DataFrame:
    """Count duplicates that conflict with each key's retained row, and list the differing fields.

    No pairwise comparison is needed: a field has a conflict if and only if its min and max
    fingerprints differ, and the non-conflicting rows are those in the retained row's variant.
    """
    field_hashes = (
        fingerprint(to_json(name) if name in LIST_FIELDS else name).alias(name)
        for name in VALUE_FIELDS
    )
    variants = (
        collection.filter(isnotnull("session_id"))
        .select("session_id", "seq", *field_hashes)
        .groupBy("session_id", *VALUE_FIELDS)
        .agg(count("*").alias("n"), F.min("seq").alias("seq"))
    )
    differing_fields = (
        when(F.min(name) != F.max(name), name) for name in sorted(VALUE_FIELDS)
    )
    return (
        variants.groupBy("session_id")
        .agg(
            F.sum("n").alias("copies"),
            F.min("seq").alias("kept_seq"),
            (F.sum("n") - min_by("n", "seq")).alias("conflicting_copies"),
            array_compact(array(*differing_fields)).alias("differing_fields"),
        )
        .filter(col("copies") > 1)
    )


def insertion_time(object_id: Column) -> Column:
    """Extract the insertion time from an ObjectId's first eight hex digits; null if malformed."""
    seconds = conv(substring(object_id, 1, 8), 16, 10).cast("bigint")
    return when(
        object_id.rlike(_OBJECT_ID_PATTERN), from_micros(seconds * MICROS_PER_SECOND)
    )


def late_arrivals(collection: DataFrame, mart_hour: int = 1) -> DataFrame:
    """Count, per start date, the sessions that arrived after the next day's mart run."""
    sessions = clean_sessions(
        collection, insertion_time(col("object_id")).alias("inserted")
    )
    cutoff = add_minutes(col("start_date").cast("timestamp_ntz"), (24 + mart_hour) * 60)
    inserted_at = col("inserted")
    return sessions.groupBy(col("start_date").alias("summary_date")).agg(
        count("*").alias("total_sessions"),
        count_if(inserted_at.isNull()).alias("unknown_sessions"),
        count_if(inserted_at > cutoff).alias("late_sessions"),
        F.max(datediff(inserted_at.cast("date"), "start_date")).alias(
            "max_days_behind"
        ),
    )
