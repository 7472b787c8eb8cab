"""Segment products with k-means on traffic, cart rate and share of campaign traffic."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.text import is_non_empty
from storetally.operators.attribution import product_visits
from storetally.runtime import materialize, run_concurrently
from storetally.schemas import CARTS


def segment_products(
    visits: DataFrame,
    mapping: DataFrame,
    num_segments: int = 5,
    min_sessions: int = 20,
    num_runs: int = 3,
) -> DataFrame:
    """Assign a ``segment`` to products with enough visits, across all brands, using the lowest-cost k-means run."""
    flagged_visits = visits.withColumn("from_campaign", is_non_empty("utm_campaign"))
    sessions = F.sum("sessions")
    products = materialize(
        product_visits(flagged_visits, mapping, "from_campaign", id_column="catalog_id")
        .groupBy("brand", "product_id")
        .agg(
            sessions.alias("sessions"),
            (F.sum(CARTS) / sessions).alias("cart_share"),
            (
                F.sum(F.col("sessions") * F.col("from_campaign").cast("int")) / sessions
            ).alias("campaign_share"),
        )
        .where(F.col("sessions") >= min_sessions)
    )

    features = [F.col("cart_share"), F.col("campaign_share"), F.log("sessions")]
    count, *moments = products.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if count == 0:
        return products.withColumn("segment", F.lit(0))
    standardized = (
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
    )
    features_df = products.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )

    fit_functions = (
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        ).fit
        for seed in range(num_runs)
    )
    models = run_concurrently(
        visits.sparkSession, *(partial(fit, features_df) for fit in fit_functions)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
