"""Estimate the price elasticity of the quantity bought per order line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_elasticity(order_lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each brand's least-squares slope of log quantity on log price, with product fixed effects.

    Only price changes within a catalogued product affect the slope, so it is computed from per-product moments.
    """
    price = F.col("line_item_price")
    quantity = F.col("line_item_quantity")
    product_stats = (
        order_lines.where((price > 0) & (quantity > 0))
        .groupBy("brand", "product_id")
        .agg(
            F.count("*").alias("lines"),
            (F.min(price) < F.max(price)).alias("repriced"),
            F.regr_sxx(F.log(quantity), F.log(price)).alias("variation"),
            F.regr_sxy(F.log(quantity), F.log(price)).alias("covariation"),
        )
        .where("repriced")
        .join(
            mapping.select("brand", F.col("product_id").cast("string")),
            ["brand", "product_id"],
            "left_semi",
        )
    )
    slope = F.try_divide(F.sum("covariation"), F.sum("variation"))
    return product_stats.groupBy("brand").agg(
        F.count("*").alias("products"),
        F.sum("lines").alias("line_count"),
        F.when(F.abs(slope) >= 1e-9, slope).otherwise(0.0).alias("elasticity"),
    )
