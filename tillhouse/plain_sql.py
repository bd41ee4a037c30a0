"""Reference DuckDB SQL for each query, stored in a ``.sql`` file next to its implementation.

The SQL defines a query's expected result without regard to scale, and the tests compare the two.
It reads the tables of an export as views, through the CTEs in ``typed_tables.sql``.
"""

from importlib.resources import files


def build_statement(name: str, source: str = "raw_source") -> str:
    """Build a runnable statement from a SQL file such as ``plans/customer_ltv``."""
    return with_typed_tables(_read_sql(name), source)


def with_typed_tables(query: str, source: str = "raw_source") -> str:
    """Prepend the shared CTEs to the query.

    ``source`` selects their input: ``raw_source`` for the full history, or ``landed_source`` for
    the drops of the daily run's load date.
    """
    ctes = ",\n".join(
        _read_sql(name) for name in ("landed_records", source, "typed_tables")
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return (
        files("tillhouse").joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
