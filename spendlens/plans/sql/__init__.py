"""Reference implementations in DuckDB SQL, which the tests use to verify query results.

``<name>.sql`` is one statement over the tables of a data folder and the common table expressions
in ``definitions.sql``. The SQL favours readability over scalability.
"""

from __future__ import annotations

from importlib.resources import files

_DEFINITIONS = "definitions"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(names - {_DEFINITIONS})


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to make it self-contained."""
    return f"{_read_sql_file(_DEFINITIONS)}SELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the reference SQL for the query ``name``, including the shared CTEs."""
    return with_definitions(_read_sql_file(name))
