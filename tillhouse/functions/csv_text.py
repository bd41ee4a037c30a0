"""Inspect the structure of a CSV line without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped quote ("") ends one quoted segment and starts the next, so a quoted field is one or more segments.
_QUOTED = r'(?:"[^"]*+")++'
_FIELD_START = r"(?<![^,])"


def is_blank(line: Column) -> Column:
    """Return whether the line contains only whitespace, in which case Spark's CSV reader skips it."""
    return ~line.rlike(r"[^\x00-\x20]")


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes and including a trailing empty field."""
    stripped_line = F.when(
        line.contains('"'), F.regexp_replace(line, _FIELD_START + _QUOTED, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped_line)
        - F.octet_length(F.replace(stripped_line, F.lit(",")))
        + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED}|[^,]*),"), 1
    )
    return F.transform(raw_fields, unquote)
