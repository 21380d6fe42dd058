"""Wall-clock timestamp expressions, independent of the session time zone and the current date."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    expr,
    find_in_set,
    hour,
    lit,
    make_dt_interval,
    minute,
    nullifzero,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
)

from sojourn.functions.text import ascii_lower

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTH_NAMES = [name[:3] for name in _MONTH_NAMES]

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_ANY_MONTH_NAME = f"(?i:{'|'.join(_MONTH_NAMES + _SHORT_MONTH_NAMES)})"
_SHORT_MONTH_NAME = f"(?i:{'|'.join(_SHORT_MONTH_NAMES)})"
_DAY = r"(?<day>\d\d?)"
_TIME = r"(?<clock>(?: \d\d?:\d\d(?::\d\d)?)?)"
# A fraction or UTC offset is only valid after seconds. The clock group excludes the offset.
_ISO_TIME = r"(?<clock>[T ]\d\d?:\d\d:\d\d(?:\.\d+)?|(?:[T ]\d\d?:\d\d)?(?= *\z))(?:Z|[+-]\d\d:\d\d)?"

# Supported timestamp formats, in order of precedence.
_TIMESTAMP_PATTERNS = (
    f"{_YEAR}-{_MONTH}-{_DAY}{_ISO_TIME}",
    f"{_YEAR}/{_MONTH}/{_DAY}{_TIME}",
    f"{_MONTH}/{_DAY}/{_YEAR}{_TIME}",
    f"{_DAY}/{_MONTH}/{_YEAR}{_TIME}",
    rf"{_YEAR}(?<month>\d\d)(?<day>\d\d){_TIME}",
    f"{_ANY_MONTH_NAME} {_DAY}, {_YEAR}{_TIME}",
    f"{_DAY} {_SHORT_MONTH_NAME} {_YEAR}{_TIME}",
)
_GROUP_NAME = re.compile(r"\(\?<(\w+)>")

# Fast path for the most common variant of the first format, which Spark can cast directly.
_CASTABLE_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"


def parse_timestamp(text: Column, extra_patterns: Sequence[str] = ()) -> Column:
    """Parse a timestamp using the first matching format; return null if unmatched or invalid.

    UTC offsets are ignored, and a date without a time defaults to midnight. Each entry in
    ``extra_patterns`` is a regular expression with the named groups ``year``, ``month``, ``day``
    and optionally ``clock``. A pattern may omit ``month`` if its first word is a month name.
    """
    # Combine all formats into one regex. Only the matching alternative's groups capture any text.
    patterns = [*_TIMESTAMP_PATTERNS, *extra_patterns]
    alternatives = (
        _GROUP_NAME.sub(rf"(?<\g<1>{n}>", pattern) for n, pattern in enumerate(patterns)
    )
    combined_pattern = rf"^ *(?:{'|'.join(alternatives)}) *\z"
    year, month, day, time_of_day = (
        "".join(
            f"${{{name}}}"
            for name in _GROUP_NAME.findall(combined_pattern)
            if name.startswith(part)
        )
        for part in ("year", "month", "day", "clock")
    )
    month_abbr = ascii_lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    month_num = nullifzero(find_in_set(month_abbr, lit(",".join(_SHORT_MONTH_NAMES))))
    iso_template = concat_ws(
        "", lit(f"{year}-{month}"), month_num, lit(f"-{day}{time_of_day}")
    )
    return (
        when(text.rlike(_CASTABLE_TIMESTAMP), text)
        .when(
            text.rlike(combined_pattern),
            regexp_replace(text, combined_pattern, iso_template),
        )
        .try_cast("timestamp_ntz")
    )


def strict_timestamp(text: Column, error_message: Column) -> Column:
    """Like ``parse_timestamp``, but raise ``error_message`` for non-empty, unparseable text."""
    return coalesce(parse_timestamp(text), when(text != "", raise_error(error_message)))


def time_status(text: Column, parsed: Column) -> Column:
    """Classify ``text`` as ``readable``, ``missing`` (null or empty) or ``unparseable``."""
    return (
        when(parsed.isNotNull(), "readable")
        .when(text.isNull() | (text == ""), "missing")
        .otherwise("unparseable")
    )


def duration_seconds(start: Column, end: Column) -> Column:
    """Return the signed seconds from ``start`` to ``end``, as a decimal to keep sums exact."""
    return (end - start).cast("decimal(18,6)")


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add whole minutes to a wall-clock timestamp."""
    return timestamp + make_dt_interval(mins=lit(minutes))


def floor_minutes(timestamp: Column, width: int) -> Column:
    """Round ``timestamp`` down to the start of its ``width``-minute bucket, aligned to midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return add_minutes(midnight, minute_of_day - minute_of_day % width)


def to_micros(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01."""
    return (duration_seconds(expr(_EPOCH), timestamp) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a timestamp; the inverse of ``to_micros``."""
    return expr(_EPOCH) + expr("interval '0.000001' second") * micros


def time_bucket_index(micros: Column, width: int) -> Column:
    """Return the ``width``-microsecond bucket index, using exact integer floor division."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))
