"""Column expressions for empty-string handling and landing path normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storetally.functions.columns import as_column

PRODUCT_PREFIX = "/products/"


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def fill_default(text: Column | str, default: str, *, blank: bool = True) -> Column:
    """Replace nulls with ``default``. If ``blank`` is true, also replace empty strings."""
    return F.coalesce(empty_to_null(text) if blank else as_column(text), F.lit(default))


def normalize_path(path: Column | str) -> Column:
    """Normalize a path for use as a join key by stripping trailing slashes. The root path ``/`` is unchanged."""
    path = as_column(path)
    return F.when(
        path.endswith("/") & (path != "/"), F.rtrim(path, F.lit("/"))
    ).otherwise(path)


def product_path(handle: Column | str) -> Column:
    """Return the landing path for a product handle, or null if the handle is null or empty."""
    return F.concat(F.lit(PRODUCT_PREFIX), empty_to_null(handle))
