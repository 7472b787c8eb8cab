"""Visit-level logistic regression on hashed categorical features, predicting add-to-cart and bot probability.

Feature hashing keeps the model size fixed regardless of the number of paths and campaigns, and handles null and
unseen values without a vocabulary. All brands' pages and campaigns share the feature space, so ``num_features``
should be raised with the number of tenants.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.text import normalize_path
from storetally.operators.visits import count_visits, deduplicate_visits, is_counted
from storetally.runtime import materialize
from storetally.schemas import PATH

NUM_HASHED_FEATURES = 2**16
# Precision of the Gaussian prior on each coefficient. Rare categories stay near 0 until they have enough visits.
PRIOR_PRECISION = 10.0
MAX_ITERATIONS = 30


def predict_cart_propensity(
    visits: DataFrame, cutoff: date, num_features: int = NUM_HASHED_FEATURES
) -> DataFrame:
    """Predict the add-to-cart probability of human visits on or after ``cutoff``, training on earlier ones."""
    human_visits = visits.where(F.col("human_or_bot_session") == "human").fillna(
        {"added_to_cart": False}
    )
    return _score(
        human_visits,
        "added_to_cart",
        F.col("date") < F.lit(cutoff),
        _visit_features(),
        num_features,
        "cart_probability",
    )


def predict_bot_scores(
    visits: DataFrame, cutoff: date, num_features: int = NUM_HASHED_FEATURES
) -> DataFrame:
    """Train on classified visits before ``cutoff`` and predict the bot probability of all other visits."""
    labelled = visits.withColumn(
        "is_bot", F.when(is_counted(), F.col("human_or_bot_session") == "bot")
    )
    feature_exprs = _visit_features() | {"cart": F.col("added_to_cart").cast("string")}
    is_training = is_counted() & (F.col("date") < F.lit(cutoff))
    return _score(
        labelled, "is_bot", is_training, feature_exprs, num_features, "bot_probability"
    )


def _visit_features() -> dict[str, Column]:
    def normalize(name: str) -> Column:
        return F.lower(F.trim(name))

    return {
        "page_type": normalize("landing_page_type"),
        "page": F.concat(
            "brand", normalize_path(F.substring_index(normalize(PATH), "?", 1))
        ),
        "source": normalize("utm_source"),
        "medium": normalize("utm_medium"),
        "campaign": F.concat("brand", F.lit("/"), normalize("utm_campaign")),
        "referrer": normalize("referrer_name"),
        "time_of_day": F.floor(F.col("hour") / 3).cast("string"),
    }


def _score(
    visits: DataFrame,
    label_col: str,
    is_training: Column,
    feature_exprs: Mapping[str, Column],
    num_features: int,
    output_col: str,
) -> DataFrame:
    # FeatureHasher skips nulls, but a missing value such as the referrer is informative, so encode it as a category.
    featurized = visits.withColumns(
        {
            name: F.coalesce(value, F.lit("(null)"))
            for name, value in feature_exprs.items()
        }
    )
    hasher = FeatureHasher(
        inputCols=["brand", *feature_exprs],
        outputCol="features",
        numFeatures=num_features,
    )
    # Aggregate visits with identical features and label into one weighted training example.
    hashed_counts = hasher.transform(
        count_visits(featurized.where(is_training), *feature_exprs, label_col)
    )
    train_df = materialize(
        hashed_counts.select(
            "features", F.col(label_col).cast("double").alias("label"), "sessions"
        )
    )
    class_counts = dict(train_df.groupBy("label").sum("sessions").collect())

    scored = deduplicate_visits(
        featurized.where(~is_training), *feature_exprs, label_col
    )
    if len(class_counts) < 2:
        probability = F.lit(
            (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
        )
    else:
        regression = LogisticRegression(
            weightCol="sessions",
            regParam=PRIOR_PRECISION / sum(class_counts.values()),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = regression.fit(train_df).setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(hasher.transform(scored))
        # Round for reproducibility: task completion order affects the last digits of the fit.
        probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        "brand", "session_id", label_col, probability.alias(output_col)
    )
