"""Parse dates, integers and monetary amounts from CSV string fields.

Spark's casts are too permissive (``2024-3``, ``1e3``, ``+5``), so the format is validated with a regex
first. Leading and trailing spaces are allowed. Unparseable values become null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY_TYPE: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
}


def parse(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, or null if invalid. Money is rounded to cents, half away from zero."""
    return (
        F.col(column) if data_type == "string" else F.expr(parse_sql(column, data_type))
    )


def parse_sql(expr: str, data_type: str) -> str:
    """Return the SQL expression equivalent to ``parse`` for a non-string type."""
    return rf"if({expr} rlike r'\A *{_TYPE_PATTERNS[data_type]} *\z', try_cast({expr} AS {data_type}), NULL)"


def trim_upper(column: Column | str) -> Column:
    """Trim and uppercase a string. Used to normalise statuses and countries for comparison."""
    return F.upper(F.trim(column))


def is_cancelled(status: Column | str = "order_status") -> Column:
    """Return whether the status is CANCELLED, ignoring case and surrounding spaces. Null yields false."""
    return trim_upper(status).eqNullSafe("CANCELLED")
