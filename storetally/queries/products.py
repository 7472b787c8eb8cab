"""Product and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from storetally.analytics import anchors, baskets, products
from storetally.operators.visits import filter_counted_visits
from storetally.sources.inputs import Inputs


def _load_traffic_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return (
        filter_counted_visits(inputs.store_sessions),
        inputs.product_mapping,
        inputs.order_lines,
    )


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales per brand and week, with their visits and prior-week sales."""
    return products.weekly_top_products(*_load_traffic_and_sales(spark, data_dir))


def product_rolling_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day cart and conversion rates for each product on each day it was active."""
    return products.rolling_conversion(*_load_traffic_and_sales(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products have visits, orders, both or neither, and which were sold but are not in the catalog."""
    return products.catalog_coverage(*_load_traffic_and_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative share of brand net sales: first 80% (A), next 15% (B) and last 5% (C)."""
    return products.classify_products_abc(Inputs(spark, data_dir).order_lines)


def discounts_and_returns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly gross sales, discounts and returns by product type."""
    inputs = Inputs(spark, data_dir)
    return products.discounts_and_returns(inputs.order_lines, inputs.product_mapping)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.find_co_purchased_pairs(Inputs(spark, data_dir).order_lines)


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.find_frequent_itemsets(Inputs(spark, data_dir).order_lines)


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in its brand's co-purchase graph."""
    return anchors.product_pagerank(Inputs(spark, data_dir).order_lines)
