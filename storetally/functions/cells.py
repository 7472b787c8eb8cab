"""Parsers for the loosely typed cells of analytics responses. Each function takes a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-negative integer: one to nine digits, with an optional ".0" suffix.
INTEGER_PATTERN = r"\A[0-9]{1,9}(\.0)?\z"


def _parse_int_sql(col_name: str) -> str:
    return f"if({col_name} RLIKE r'{INTEGER_PATTERN}', try_cast(substring_index({col_name}, '.', 1) AS int), NULL)"


def parse_count(col_name: str) -> Column:
    """Parse a count, returning 0 for null or empty values and null for malformed ones."""
    return F.expr(f"if({col_name} <> '', {_parse_int_sql(col_name)}, 0L)")


def parse_hour(col_name: str) -> Column:
    """Parse an hour from 0 to 23. Missing or invalid values return null rather than defaulting to midnight."""
    return F.expr(
        f"if({_parse_int_sql(col_name)} <= 23, {_parse_int_sql(col_name)}, NULL)"
    )
