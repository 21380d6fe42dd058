"""Exceptions raised explicitly by Sojourn jobs."""


class SojournError(Exception):
    """Base class for all Sojourn exceptions."""


class ConfigurationError(SojournError):
    """A setting is missing or incompatible with the stored state."""


class ConcurrentWriteError(SojournError):
    """Another job committed to a table after this job had read it."""


class ConstraintViolation(SojournError, ValueError):
    """Rows violate a NOT NULL constraint on the target table."""

    def __init__(self, column: str, row_count: int, first_seq: int):
        super().__init__(
            f"{column} is null in {row_count} rows, first at seq {first_seq}"
        )
        self.column = column
        self.row_count = row_count
        self.first_seq = first_seq


class UnparseableTimeError(SojournError, ValueError):
    """A job running in strict mode could not parse a stored timestamp."""


class AuditFailure(SojournError, ValueError):
    """The replica contains duplicate keys or rows in the wrong monthly partition."""
