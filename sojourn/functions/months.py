"""Labels and table names for the replica's monthly partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, lit, nullif, regexp_extract, trunc

from sojourn.schemas import COLLECTION

_YEAR_AND_MONTH = r"(?:^|_)(\d{1,9})_(\d{1,9})\z"


def month_label(date: Column) -> Column:
    """Format a date as a month label, such as ``2024_03``."""
    return date_format(date, "yyyy_MM")


def replica_name(collection: str = COLLECTION) -> str:
    """Return a collection's replica name, such as ``rep_usersessions``."""
    return f"rep_{collection.lower()}"


def table_prefix(collection: str = COLLECTION) -> str:
    """Return the prefix that precedes the month label in monthly table names."""
    return f"{replica_name(collection)}_"


def parse_month_label(label: Column) -> tuple[Column, Column]:
    """Parse a label's year and month suffix without range validation; return nulls if absent."""
    year, month = (
        nullif(regexp_extract(label, _YEAR_AND_MONTH, group), lit("")).cast("int")
        for group in (1, 2)
    )
    return year, month


def is_misplaced(label: Column, date: Column) -> Column:
    """Return whether ``date`` is outside the month in ``label``; null for an unparseable label."""
    year, month = parse_month_label(label)
    return (F.year(date) != year) | (F.month(date) != month)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date, "month").alias("month_start")
