"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The queries favour clear correctness over performance. The tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("riskloom.plans", "riskloom.streaming")


def sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, expanding each ``{{other}}`` placeholder into that query as a subquery."""
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{sql_definition(match[1])})",
                path.read_text("utf-8"),
            )
    raise KeyError(f"there is no SQL definition of {name}")
