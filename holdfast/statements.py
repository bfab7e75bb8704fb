"""DuckDB reference queries for the jobs whose results can be expressed in SQL.

The queries are stored in the ``sql`` directories next to the jobs and read the input tables by name. They are written
for clarity, not for scale; the tests compare each job with its query. ``$name`` references a shared SQL fragment.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIRS = ("plans/sql", "streaming/sql")
_SQL_FRAGMENTS_DIR = "plans/sql/parts"


def _read_sql_files(directory: str) -> dict[str, str]:
    sql_files = (
        entry
        for entry in files(__package__).joinpath(directory).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in sql_files
    }


def load_sql_statements() -> dict[str, str]:
    """Return the reference queries keyed by job name, with shared fragments expanded."""
    fragments = _read_sql_files(_SQL_FRAGMENTS_DIR)

    def expand_fragments(sql: str) -> str:
        placeholders = Template(sql).get_identifiers()
        return Template(sql).safe_substitute(
            {name: expand_fragments(fragments[name]) for name in placeholders}
        )

    return {
        name: expand_fragments(sql)
        for directory in _SQL_DIRS
        for name, sql in sorted(_read_sql_files(directory).items())
    }
