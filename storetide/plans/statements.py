"""Reference implementations of the queries in plain DuckDB SQL."""

from importlib import resources

SHARED_INPUTS_NAME = "shared_inputs"


def _read_sql(name: str) -> str:
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(
        {file.name.removesuffix(".sql") for file in files} - {SHARED_INPUTS_NAME}
    )


def with_shared_inputs(sql: str) -> str:
    """Prepend the shared input definitions to make ``sql`` a self-contained statement."""
    return f"{_read_sql(SHARED_INPUTS_NAME)}SELECT * FROM (\n{sql})"


def load_statement(name: str) -> str:
    """Load a query's SQL, which expects views named after the input tables."""
    return with_shared_inputs(_read_sql(name))
