"""Reference implementations of the Spark queries in plain DuckDB SQL.

The statements live in a ``sql`` folder next to the code they describe. They favour clarity over
performance, and the tests compare each Spark query against its reference SQL.
A ``{{name}}`` placeholder expands to the shared fragment ``operators/sql/<name>.sql``.
"""

import re
from importlib.resources import files

_SQL_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load a package's SQL query over the extract tables, inlining any shared fragments."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _SQL_FRAGMENT_PATTERN.sub(
        lambda match: f"(\n{load_sql('sojourn.operators', match[1])})", sql
    )
