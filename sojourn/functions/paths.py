"""Column expressions for a session's page navigation path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    get,
    greatest,
    lit,
    size,
)


def length(items: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))


def page_path(pages: Column) -> Column:
    """Remove null and empty entries from the visited pages, treating a null array as empty."""
    return coalesce(array_compact(array_remove(pages, "")), array())


def steps(path: Column) -> Column:
    """Return the transitions between consecutive pages as ``(from_url, to_url)`` structs."""
    count = greatest(size(path) - 1, lit(0))
    return arrays_zip(
        F.slice(path, 1, count).alias("from_url"),
        F.slice(path, 2, count).alias("to_url"),
    )


def is_run_start(items: Column, index: Column) -> Column:
    """Return whether the element at zero-based ``index`` differs from the previous element."""
    return ~get(items, index - 1).eqNullSafe(get(items, index))


def collapse_runs(path: Column) -> Column:
    """Remove consecutive duplicate pages, such as reloads, from a path."""
    return F.filter(path, lambda _, index: is_run_start(path, index))
