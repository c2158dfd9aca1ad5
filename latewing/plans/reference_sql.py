"""Reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in ``sql/<query>.sql`` beside this module, written for
DuckDB over the input tables registered as views under their names. Table
expressions that several queries use stand once in ``sql/shared/<name>.sql``
and are named as ``{name}`` after WITH. Tests compare the Spark result of each
query with it.
"""

from __future__ import annotations

from importlib import resources


def _texts(folder) -> dict[str, str]:
    """File name without its ending -> text, of the SQL files in a folder."""
    found = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {entry.name.removesuffix(".sql"): entry.read_text() for entry in sorted(found, key=lambda entry: entry.name)}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    folder = resources.files("latewing.plans") / "sql"
    queries = _texts(folder)
    for name, text in _texts(folder / "shared").items():
        queries = {query: sql.replace(f"{{{name}}}", text.rstrip()) for query, sql in queries.items()}
    return queries
