"""Reference implementations of the named queries in plain SQL.

Each query's SQL lives in the ``sql`` directory next to its module. The statements run in DuckDB
against the source tables and favour simplicity over scalability, so that tests can check each
Spark result against an independent definition. ``${name}`` in a statement includes another SQL
file from the same directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_SQL_PATH = (
    Path(__file__).parent / "cleaning" / "sql" / "cleaned_tables.sql"
)


def build_statement(select_sql: str) -> str:
    """Build a complete statement by prepending the shared CTEs (``bars``, ``sales``, etc.)."""
    return f"{_SHARED_TABLES_SQL_PATH.read_text()}\nSELECT * FROM (\n{select_sql}\n)"


def get_query_sql(query: Callable) -> str | None:
    """Return the query's full SQL, or None for an estimate or model with no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return build_statement(_expand_includes(path)) if path.is_file() else None


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_includes(path.with_stem(match[1])),
        path.read_text(),
    )
