"""Predict a review's rating from its comment sentiment, customer and product.

The sentiment model and the customer and product offsets from the mean are fitted on 80% of the
training reviews. A linear regression on the held-out 20% then learns the weights used to blend
these base models.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sqrt,
    tanh,
    xxhash64,
)

from feedloom.execution import run_concurrently, materialize
from feedloom.functions.ratings import NEUTRAL_RATING, clamp, is_valid_rating
from feedloom.models.biases import DAMPING, damped_residual
from feedloom.models.sentiment import train_sentiment_model, with_label_scores
from feedloom.operators.joins import lookup
from feedloom.operators.totals import aggregate_ratings
from feedloom.sources.store import Change, Snapshot

_OFFSET_COLUMNS = {"customer_id": "customer_offset", "product_id": "product_offset"}
_CONTRASTS = (
    ("Positive", "Negative"),
    ("Positive", "Neutral"),
    ("Neutral", "Negative"),
)


def _with_features(model: Snapshot, reviews: DataFrame) -> DataFrame:
    df = with_label_scores(model, reviews)
    for key, table in _OFFSET_COLUMNS.items():
        df = lookup(
            df, model.read(table), key, "left", row_id="review_id", keys_like=reviews
        )
    # Log-odds grow with comment length; tanh bounds them so that very long comments do not dominate the fit.
    sentiment_features = (
        tanh((col(high_label) - col(low_label)) / sqrt("tokens") / 6)
        for high_label, low_label in _CONTRASTS
    )
    offsets = (coalesce(offset, lit(0.0)) for offset in _OFFSET_COLUMNS.values())
    return df.select(
        *reviews.drop("comments").columns,
        array(*sentiment_features, *offsets).alias("features")
    )


def train_rating_model(model: Change, reviews: DataFrame) -> None:
    """Train on reviews with a valid rating and save the model's tables and weights."""
    rated_reviews = reviews.filter(is_valid_rating(col("rating"))).select(
        "review_id", *_OFFSET_COLUMNS, "rating", "comments"
    )
    mean = rated_reviews.agg(coalesce(avg("rating"), lit(NEUTRAL_RATING))).first()[0]
    is_holdout = pmod(xxhash64("review_id"), 5) == 0
    train_reviews = rated_reviews.filter(~is_holdout)

    def save_offsets(key: str) -> None:
        offset = damped_residual(lit(mean), DAMPING).alias(_OFFSET_COLUMNS[key])
        model.replace(
            _OFFSET_COLUMNS[key],
            aggregate_ratings(train_reviews, key).groupBy(key).agg(offset),
        )

    run_concurrently(
        model.spark,
        lambda: train_sentiment_model(model, train_reviews),
        lambda: save_offsets("customer_id"),
        lambda: save_offsets("product_id"),
    )
    blend_params = {"mean": mean, "intercept": mean, "weights": []}
    holdout_examples = materialize(
        _with_features(model, rated_reviews.filter(is_holdout)).select(
            "rating", "features"
        )
    )
    # The regression needs at least two distinct ratings; otherwise fall back to the mean.
    if holdout_examples.agg(F.min("rating") < F.max("rating")).first()[0]:
        regression = LinearRegression(labelCol="rating", regParam=1e-3, solver="normal")
        blend_model = regression.fit(
            holdout_examples.withColumn("features", array_to_vector("features"))
        )
        blend_params |= {
            "intercept": blend_model.intercept,
            "weights": blend_model.coefficients.toArray().tolist(),
        }
    model.marks["blend"] = blend_params


def predict_ratings(model: Snapshot, reviews: DataFrame) -> DataFrame:
    """Replace ``comments`` with a ``predicted_rating`` in the valid range. Handles unseen customers and products."""
    blend_params = model.marks["blend"]
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(blend_params["weights"])
    )
    prediction = sum(terms, lit(blend_params["intercept"]))
    return (
        _with_features(model, reviews)
        .withColumn("predicted_rating", clamp(prediction))
        .drop("features")
    )


def compute_rating_rmse(model: Snapshot, predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the predictions and of a baseline that always predicts the training mean."""
    rating = col("rating")
    return predictions.agg(
        count("*").alias("test_rows"),
        sqrt(avg((rating - col("predicted_rating")) ** 2)).alias("rmse"),
        sqrt(avg((rating - model.marks["blend"]["mean"]) ** 2)).alias("rmse_of_mean"),
    )
