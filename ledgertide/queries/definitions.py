"""Loaders for the queries' reference SQL definitions."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_TABLES_SQL_NAME = "shared_tables"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.stem
        for path in _SQL_DIR.glob("*.sql")
        if path.stem != _SHARED_TABLES_SQL_NAME
    )


def with_shared_tables(statement: str) -> str:
    """Prefix a statement with the shared CTEs that define the cleaned and decoded tables."""
    shared_ctes = (_SQL_DIR / f"{_SHARED_TABLES_SQL_NAME}.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def load_sql_definition(name: str) -> str:
    """Load the DuckDB statement for a query with its default parameters.

    The statement reads from views named after the source tables.
    """
    return with_shared_tables((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
