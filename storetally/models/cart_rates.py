"""Empirical-Bayes cart rates: the rates of low-traffic products are shrunk toward their brand's rate.

The amount of shrinkage is each brand's maximum-likelihood beta-binomial *prior strength*. The likelihood is
smooth in the log of the strength, so a single aggregation evaluates it at a few Chebyshev nodes and the
interpolant is maximized, which avoids scanning the products once per search step.
"""

import math

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.operators.attribution import product_visits
from storetally.operators.joins import lookup_join, spread
from storetally.runtime import materialize
from storetally.schemas import CARTS

MAX_PRIOR_STRENGTH = 10_000.0
CHEBYSHEV_NODES = chebyshev.chebpts2(40)


def smoothed_cart_rates(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each visited product's cart rate, shrunk toward its brand's with a prior of 1 to 10,000 visits."""
    products = materialize(
        product_visits(visits, mapping, id_column="catalog_id").withColumnRenamed(
            CARTS, "carts"
        )
    )
    brand_rates = products.groupBy("brand").agg(
        (F.sum("carts") / F.sum("sessions")).alias("brand_rate")
    )
    priors = (
        _log_likelihood_grid(products, brand_rates)
        .groupBy("brand", "brand_rate")
        .agg(
            F.sort_array(F.collect_list(F.struct("strength", "likelihood"))).alias(
                "curve"
            )
        )
        .select(
            "brand",
            "brand_rate",
            _optimize_prior_strength(F.col("curve.likelihood")).alias("prior_strength"),
        )
    )
    prior_strength = F.col("prior_strength")
    smoothed_rate = (F.col("carts") + prior_strength * F.col("brand_rate")) / (
        F.col("sessions") + prior_strength
    )
    return lookup_join(products, priors, ["brand"]).withColumn(
        "smoothed_rate", smoothed_rate
    )


def _log_likelihood_grid(products: DataFrame, brand_rates: DataFrame) -> DataFrame:
    """Evaluate each brand's log-``likelihood``, up to a constant, at every ``strength`` in the grid.

    Each product contributes three rising factorials: for its cart visits, non-cart visits and total visits. Each
    term depends only on that count, so products with the same count are grouped and evaluated once.
    """
    counts = F.expr(
        "explode(map('carts', carts, 'others', sessions - carts, 'all', sessions)) AS (kind, steps)"
    )
    terms = (
        products.select("brand", counts)
        .where(F.col("steps") > 0)
        .groupBy("brand", "kind", "steps")
        .count()
    )
    kind, rate = F.col("kind"), F.col("brand_rate")
    share = (
        F.when(kind == "carts", rate).when(kind == "others", 1 - rate).otherwise(1.0)
    )
    sign = F.when(kind == "all", -1).otherwise(1)
    log_rising_factorial = _log_gamma(F.col("shape") + F.col("steps")) - _log_gamma(
        F.col("shape")
    )
    return (
        spread(lookup_join(terms, brand_rates, ["brand"]), "brand", "steps")
        .withColumn(
            "strength",
            F.explode(
                F.lit(
                    [
                        MAX_PRIOR_STRENGTH ** ((node + 1) / 2)
                        for node in CHEBYSHEV_NODES.tolist()
                    ]
                )
            ),
        )
        .withColumn("shape", F.col("strength") * share)
        .groupBy("brand", "brand_rate", "strength")
        .agg(F.sum(sign * F.col("count") * log_rising_factorial).alias("likelihood"))
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, up to a constant, with Stirling's series at ``x + 6``, where it is accurate to 1e-10."""
    z = x + 6
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    return (
        (z - 0.5) * F.log(z)
        - z
        + series
        - F.log(math.prod((x + step for step in range(1, 6)), start=x))
    )


def _optimize_prior_strength(log_likelihoods: Column) -> Column:
    def grid_search(curves: pd.Series) -> pd.Series:
        coefficients = chebyshev.chebfit(
            CHEBYSHEV_NODES, np.stack(curves, axis=1), len(CHEBYSHEV_NODES) - 1
        )
        best, radius = np.zeros(len(curves)), 1.0
        while radius > 1e-7:
            grid = np.clip(best + np.linspace(-radius, radius, 65)[:, None], -1, 1)
            best = grid[
                chebyshev.chebval(grid, coefficients, tensor=False).argmax(axis=0),
                np.arange(len(curves)),
            ]
            radius /= 32
        # A flat likelihood (e.g. one visit per product) has no product-level signal, so use the maximum strength.
        is_flat = np.abs(coefficients[1:]).sum(axis=0) < 1e-6
        return pd.Series(MAX_PRIOR_STRENGTH ** ((np.where(is_flat, 1, best) + 1) / 2))

    return F.pandas_udf(grid_search, "double")(log_likelihoods)
