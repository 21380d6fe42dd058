"""Compare large values by 64-bit hash to avoid shuffling the values themselves."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def fingerprint(*columns: Column | str) -> Column:
    """Return a 64-bit hash of scalar columns that is sensitive to nulls and their positions.

    Fingerprints are only compared between rows with the same key, so the collision probability
    is 2**-64 per comparison, regardless of table size. Serialize arrays with ``to_json`` first,
    because hashing an array directly ignores its null elements.
    """
    return xxhash64(*columns, *map(isnull, columns))
