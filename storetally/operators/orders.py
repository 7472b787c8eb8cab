"""Order lines and their aggregates. Lines have no primary key, so identical lines are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.functions.measures import MONEY_TYPE, line_net, line_units
from storetally.functions.text import is_non_empty
from storetally.schemas import PRODUCT_HOUR_KEY

ACCEPTED = "accepted"


def filter_lines_by_days(order_lines: DataFrame, days: DayRange) -> DataFrame:
    """Return the order lines created on the given local days, unchanged."""
    return order_lines.where(days.covers("created_dt"))


def sales_lines(order_lines: DataFrame) -> DataFrame:
    """Keep lines that have a date, order id and product id, and add ``date``, ``hour``, ``units`` and ``net``."""
    is_valid = (
        F.col("created_dt").isNotNull()
        & F.col("order_id").isNotNull()
        & is_non_empty("product_id")
    )
    return order_lines.where(is_valid).withColumns(
        {
            "date": F.col("created_dt"),
            "hour": F.col("created_hr"),
            "units": line_units(),
            "net": line_net(),
        }
    )


def hourly_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return the sales lines that also have a valid hour (0-23)."""
    return sales_lines(order_lines).where(F.col("hour").between(0, 23))


def line_validation_status() -> Column:
    """Return the first reason a line is rejected as an hourly sales line, or ``accepted``."""
    return (
        F.when(F.col("created_dt").isNull(), "no_date")
        .when(F.col("order_id").isNull(), "no_order")
        .when(~is_non_empty("product_id"), "no_product")
        .when(F.col("created_hr").between(0, 23), ACCEPTED)
        .otherwise("bad_hour")
    )


def sales_measures() -> list[Column]:
    """Return aggregate expressions for sales lines: distinct ``orders``, ``units_sold`` and net ``total_sales``."""
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").alias("units_sold"),
        F.sum("net").cast(MONEY_TYPE).alias("total_sales"),
    ]


def daily_product_orders(order_lines: DataFrame) -> DataFrame:
    """Compute the exact distinct order count per product and day, regardless of a line's hour or quantity."""
    return (
        order_lines.where(
            F.col("created_dt").isNotNull() & F.col("product_id").isNotNull()
        )
        .groupBy("brand", F.col("created_dt").alias("date"), "product_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def hourly_product_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate title, orders, units and net sales per product and local hour."""
    lines = hourly_sales_lines(order_lines)
    return lines.groupBy(*PRODUCT_HOUR_KEY).agg(
        F.max("line_item").alias("product_title"), *sales_measures()
    )
