"""DuckDB SQL reference implementations of the corpus queries, used by the tests to verify results."""

from __future__ import annotations

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Read the SQL statement from ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
