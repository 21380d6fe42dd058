"""Column expressions for strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` also converts non-ASCII letters, and takes seconds per JVM to load its case tables.
    """
    return translate(text, ascii_uppercase, ascii_lowercase)
