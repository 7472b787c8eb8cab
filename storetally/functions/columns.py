"""Small helpers for composing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark cannot inline it into every filter that uses it."""
    return F.explode(F.array(expr))
