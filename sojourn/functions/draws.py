"""Deterministic pseudo-random values derived only from a row number and a seed.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, md5, pmod, regexp_replace, xxhash64

from sojourn.functions.times import MICROS_PER_SECOND, from_micros


@dataclass(frozen=True)
class Draw:
    """A per-row random draw. Use ``draw.branch(salt)`` to derive an independent draw."""

    source: Column

    def branch(self, salt: Column | str | int) -> "Draw":
        return Draw(xxhash64(self.source, lit(salt)))

    def integer(self, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + pmod(self.source, lit(high - low + 1))

    def timestamp(self, year: int) -> Column:
        """Sample a timestamp uniformly from ``year``, with second precision."""
        start_seconds, end_seconds = (
            int((date(y, 1, 1) - date(1970, 1, 1)).total_seconds())
            for y in (year, year + 1)
        )
        return from_micros(
            self.integer(start_seconds, end_seconds - 1) * MICROS_PER_SECOND
        )

    def uuid(self, row_number: Column) -> Column:
        """Generate a version 4 UUID, hashing in the row number so equal draws do not collide."""
        digest = md5(concat_ws(":", self.source, row_number))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )

    def choice(self, values: Sequence[str]) -> Column:
        """Sample one of the given strings."""
        return lit(list(values))[self.integer(0, len(values) - 1)]

    def array(
        self, min_len: int, max_len: int, element_fn: Callable[["Draw"], Column]
    ) -> Column:
        """Generate an array with a uniformly sampled length and independently sampled elements."""
        elements = F.array(
            *(element_fn(self.branch(index)) for index in range(max_len))
        )
        return F.slice(elements, 1, self.integer(min_len, max_len).cast("int"))
