"""Product-level views of sales and traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.clock import (
    hour_index_to_date,
    hour_index_to_hour,
    make_hour_index,
    week_start,
)
from storetally.functions.measures import (
    MONEY_TYPE,
    line_gross,
    percent_or_null,
    sum_measures,
    fill_nulls_with_zero,
)
from storetally.functions.text import fill_default
from storetally.operators.attribution import (
    lookup_product,
    get_latest_mapping_rows,
    product_visits,
)
from storetally.operators.joins import stack
from storetally.operators.orders import sales_lines, sales_measures
from storetally.operators.ranking import running_total, top_n_per_group
from storetally.schemas import (
    BRAND_HOUR_KEY,
    CARTS,
    COUNT_MEASURES,
    PRODUCT_KEY,
    PRODUCT_HOUR_KEY,
    UNKNOWN,
)


def weekly_top_products(
    visits: DataFrame, mapping: DataFrame, order_lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each brand's best sellers per week, with their visits and the previous week's sales."""
    week_key = [*PRODUCT_KEY, "week_start"]
    sales = (
        sales_lines(order_lines)
        .withColumn("week_start", week_start("date"))
        .groupBy(*week_key)
        .agg(*sales_measures())
    )
    previous_week_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    sales_with_previous = sales.withColumn(
        "previous_sales", F.max("total_sales").over(previous_week_window)
    )
    top_products = top_n_per_group(
        sales_with_previous,
        ["brand", "week_start"],
        [F.desc("total_sales"), "product_id"],
        top_n,
    )
    traffic = product_visits(
        visits.withColumn("week_start", week_start("date")), mapping, "week_start"
    )
    measure_cols = [
        "total_sales",
        "orders",
        "previous_sales",
        *fill_nulls_with_zero("sessions"),
    ]
    return top_products.join(traffic, week_key, "left").select(
        "brand", "week_start", "position", "product_id", *measure_cols
    )


def trending_products(
    path_counts: DataFrame, mapping: DataFrame, hours: int = 3, top_n: int = 3
) -> DataFrame:
    """Return each brand's most visited products per sliding window of ``hours``, keyed by its start ``date`` and ``hour``.

    The input is pre-aggregated by local hour and path, which avoids exploding individual visits into every window.
    """
    hour_index = make_hour_index("date", "hour")
    totals = (
        lookup_product(path_counts, mapping, "catalog_id", how="inner")
        .withColumn(
            "start", F.explode(F.sequence(hour_index - (hours - 1), hour_index))
        )
        .withColumns(
            {
                "date": hour_index_to_date("start"),
                "hour": hour_index_to_hour("start"),
                "product_id": F.col("catalog_id"),
            }
        )
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*sum_measures(*COUNT_MEASURES))
    )
    return top_n_per_group(
        totals, BRAND_HOUR_KEY, [F.desc("sessions"), "product_id"], top_n
    )


def rolling_conversion(
    visits: DataFrame, mapping: DataFrame, order_lines: DataFrame, days: int = 7
) -> DataFrame:
    """Compute add-to-cart and conversion rates for each active product-day over the trailing ``days`` days.

    Distinct order counts are not additive across days. Instead, an order emits +1 on each day that it has a line, and -1
    when that line leaves the window or is superseded by its next line. The running sum is the exact distinct count.
    """
    next_date = F.lead("date").over(
        Window.partitionBy(*PRODUCT_KEY, "order_id").orderBy("date")
    )
    order_intervals = (
        sales_lines(order_lines)
        .select(*PRODUCT_KEY, "order_id", "date")
        .distinct()
        .withColumn("until", F.least(next_date, F.date_add("date", days)))
    )
    delta_cols = F.explode(F.create_map(F.lit(1), "date", F.lit(-1), "until")).alias(
        "step", "date"
    )
    order_deltas = order_intervals.select(*PRODUCT_KEY, delta_cols).withColumn(
        "active", F.col("step") > 0
    )
    traffic = product_visits(visits, mapping, "date").withColumn("active", F.lit(True))
    timeline = (
        stack(traffic, order_deltas)
        .groupBy(*PRODUCT_KEY, "date")
        .agg(
            *sum_measures(*COUNT_MEASURES, "step"), F.bool_or("active").alias("active")
        )
    )

    cumulative_window = Window.partitionBy(*PRODUCT_KEY).orderBy(F.unix_date("date"))
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    sessions_col, carts_col, orders_col = (
        f"{name}_{days}d" for name in ("sessions", "carts", "orders")
    )
    rolling_totals = {
        sessions_col: F.sum("sessions").over(trailing_window),
        carts_col: F.sum(CARTS).over(trailing_window),
        orders_col: F.sum("step").over(cumulative_window),
    }
    return (
        timeline.withColumns(rolling_totals)
        .where("active")
        .select(
            *PRODUCT_KEY,
            "date",
            *rolling_totals,
            percent_or_null(carts_col, sessions_col).alias("add_to_cart_rate_pct"),
            percent_or_null(orders_col, sessions_col).alias("conversion_rate_pct"),
        )
    )


def classify_products_abc(
    order_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive net sales, by the share of brand sales from higher-ranked products."""
    sales = (
        sales_lines(order_lines)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("net").cast(MONEY_TYPE).alias("total_sales"))
    )
    positive_sales = sales.where(F.col("total_sales") > 0)
    preceding_x100 = (F.col("running_total") - F.col("total_sales")) * 100
    total = F.col("group_total")
    return running_total(
        positive_sales, ["brand"], [F.desc("total_sales"), "product_id"], "total_sales"
    ).select(
        *PRODUCT_KEY,
        "total_sales",
        F.col("position").cast("int"),
        percent_or_null("running_total", total).alias("cumulative_share_pct"),
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def discounts_and_returns(order_lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Break net sales down into gross sales, discounts and returned units by week and product type."""
    measures = {
        "units_sold": F.col("units"),
        "units_returned": -F.least(
            F.col("line_item_quantity").cast("bigint"), F.lit(0)
        ),
        "gross_sales": line_gross(),
        "discounts": F.col("line_item_total_discount"),
        "total_sales": F.col("net"),
    }
    lines = sales_lines(order_lines).withColumns(
        measures | {"week_start": week_start("date")}
    )
    latest_mapping = get_latest_mapping_rows(mapping, "product_id")
    product_types = latest_mapping.select(
        "brand", F.col("product_id").cast("string"), "product_type"
    )
    return (
        lines.groupBy(*PRODUCT_KEY, "week_start")
        .agg(*sum_measures(*measures))
        .join(product_types, list(PRODUCT_KEY), "left")
        .groupBy(
            "brand",
            "week_start",
            fill_default("product_type", UNKNOWN, blank=False).alias("product_type"),
        )
        .agg(*sum_measures(*measures))
        .withColumns(
            {
                name: F.col(name).cast(MONEY_TYPE)
                for name in ("gross_sales", "discounts", "total_sales")
            }
        )
        .withColumn("discount_pct", percent_or_null("discounts", "gross_sales"))
    )


def catalog_coverage(
    visits: DataFrame, mapping: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Classify each product as idle, visited only, sold only, visited and sold, or sold but missing from the catalogue."""
    paths = mapping.select(
        "brand", F.col("product_id").cast("string"), F.lit(1).alias("paths")
    )
    orders = (
        sales_lines(order_lines)
        .select(*PRODUCT_KEY, "order_id")
        .distinct()
        .select(*PRODUCT_KEY, F.lit(1).alias("orders"))
    )
    has_visits = F.col("sessions") > 0
    has_orders = F.col("orders") > 0
    coverage = (
        F.when(F.col("paths") == 0, "not_in_catalog")
        .when(has_visits & has_orders, "visited_and_sold")
        .when(has_visits, "visited_only")
        .when(has_orders, "sold_only")
        .otherwise("idle")
    )
    combined = stack(paths, product_visits(visits, mapping), orders)
    return (
        combined.groupBy(*PRODUCT_KEY)
        .agg(*sum_measures("paths", "sessions", "orders"))
        .withColumn("coverage", coverage)
    )
