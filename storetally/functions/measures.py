"""Column expressions for exact rates and order-line amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storetally.functions.columns import as_column

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,4)"


def safe_divide(
    part: Column | str, whole: Column | str, *, factor: int = 1, places: int = 4
) -> Column:
    """Return ``factor * part / whole`` rounded half up, or null unless ``whole`` is positive.

    Doubles round ties such as 23/640 incorrectly, and decimal division rounds twice. Integer division
    with one guard digit avoids both problems. Falls back to decimals only on 64-bit overflow.
    """
    part, whole = as_column(part), as_column(whole)
    multiplier = F.lit(factor * 10 ** (places + 1)).cast("bigint")
    scaled_quotient = F.coalesce(
        F.call_function("div", F.try_multiply(part, multiplier), whole),
        F.call_function("div", part.cast("decimal(22,2)") * multiplier, whole),
    )
    return F.when(
        whole > 0,
        (scaled_quotient * F.lit(Decimal(10) ** -(places + 1))).cast(
            f"decimal(18,{places})"
        ),
    )


def percent_or_null(part: Column | str, whole: Column | str) -> Column:
    """Return a percentage to four decimal places, or null unless the denominator is positive."""
    return safe_divide(part, whole, factor=100)


def percent_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return a percentage to four decimal places, or 0 unless the denominator is positive."""
    return F.coalesce(percent_or_null(part, whole), F.lit(0).cast(RATE_TYPE))


def fraction_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return a ratio to four decimal places, or 0 unless the denominator is positive."""
    return F.coalesce(safe_divide(part, whole), F.lit(0).cast(RATE_TYPE))


def fill_nulls_with_zero(*col_names: str) -> list[Column]:
    """Replace nulls with 0 in the given columns, preserving their names."""
    return [F.zeroifnull(name).alias(name) for name in col_names]


def sum_measures(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, preserving its name and treating null as 0."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in col_names]


def line_units() -> Column:
    """Return the units sold on an order line. Returns (negative quantities) count as 0."""
    return F.greatest(F.col("line_item_quantity"), F.lit(0))


def line_gross() -> Column:
    """Return an order line's gross amount: price times units sold."""
    return F.zeroifnull("line_item_price") * line_units()


def line_net() -> Column:
    """Return the gross amount minus the discount. Discounts still apply to returned items, so this can be negative."""
    return line_gross() - F.zeroifnull("line_item_total_discount")
