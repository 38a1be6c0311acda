"""Reference SQL for cross-checking query results against a second engine.

A query's reference SQL is ``sql/NAME.sql`` in the query's own package. It is written for DuckDB,
over the tables of a feed archive and the relations in ``sources/sql/shared_relations.sql``, and
aims to be obviously correct rather than fast.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = (
    Path(__file__).parent / "sources" / "sql" / "shared_relations.sql"
)


def load_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_relations(path.read_text("utf-8")) if path.exists() else None


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement."""
    return f"{_SHARED_RELATIONS_PATH.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
