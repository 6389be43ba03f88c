"""Independent reference implementations of the queries in DuckDB SQL, one file per query."""

from importlib.resources import files

_SHARED_SQL_NAME = "cleaning_steps"


def build_statement(name: str) -> str:
    """Build the full SQL statement for the named query. It reads from views named after the tables."""
    return with_cleaning_ctes(_read_sql(name))


def with_cleaning_ctes(query: str) -> str:
    """Prepend the shared cleaning CTEs, such as ``records`` and ``clean``, to a query that selects from them."""
    return f"{_read_sql(_SHARED_SQL_NAME)}\nSELECT * FROM (\n{query})"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
