"""Entry points that train and apply the models on a directory of Parquet tables.

A trained model is saved, with its predictions and evaluation metrics, as a new store in the shared directory.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedloom.execution import materialize_with_cleanup, new_scratch_path
from feedloom.functions.ratings import is_valid_rating
from feedloom.functions.text import is_blank
from feedloom.models import (
    biases,
    keyword_effects,
    ratings,
    recommendations,
    sentiment,
    topics,
)
from feedloom.sources.store import Change, Store
from feedloom.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def _train_test_split(
    is_excluded: Column, excluded_split: str, held_out_by: str
) -> Column:
    """Assign non-excluded rows to the test split if ``held_out_by`` is a multiple of five, otherwise to train."""
    return (
        when(is_excluded, excluded_split)
        .when(col(held_out_by) % 5 == 0, "test")
        .otherwise("train")
    )


def _log_metrics(store: Store, model: Change, metrics: DataFrame) -> None:
    logger.info(
        "Model in %s: %s",
        store.location,
        model.log("evaluation", metrics).first().asDict(),
    )


def learn_comment_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model and score every non-blank comment. The train/test split is by customer."""
    commented_reviews = read_table(spark, data_dir, "reviews").filter(
        ~is_blank("comments")
    )
    reviews = commented_reviews.withColumn(
        "label", sentiment.label(col("rating"))
    ).withColumn(
        "split",
        _train_test_split(
            col("label").isNull(), "unlabelled", held_out_by="customer_id"
        ),
    )
    store = Store(spark, model_dir or new_scratch_path(spark, "sentiment-model"))
    with store.change() as model:
        sentiment.train_sentiment_model(model, reviews.filter(col("split") == "train"))
        comments = reviews.select("review_id", "label", "split", "comments")
        predictions = model.replace(
            "predictions", sentiment.predict_sentiment(model, comments)
        )
        _log_metrics(
            store,
            model,
            sentiment.compute_sentiment_accuracy(
                predictions.filter(col("split") == "test")
            ),
        )
    return predictions


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for every review so that missing or invalid ratings can be imputed."""
    reviews = (
        read_table(spark, data_dir, "reviews")
        .select("review_id", "customer_id", "product_id", "comments", "rating")
        .withColumn("rating", when(is_valid_rating(col("rating")), col("rating")))
        .withColumn(
            "split",
            _train_test_split(
                col("rating").isNull(), "missing", held_out_by="review_id"
            ),
        )
    )
    store = Store(spark, model_dir or new_scratch_path(spark, "rating-model"))
    with store.change() as model:
        ratings.train_rating_model(model, reviews.filter(col("split") == "train"))
        scored_reviews = ratings.predict_ratings(model, reviews).drop(
            "customer_id", "product_id"
        )
        predictions = model.replace("predictions", scored_reviews)
        _log_metrics(
            store,
            model,
            ratings.compute_rating_rmse(
                model, predictions.filter(col("split") == "test")
            ),
        )
    return predictions.withColumnRenamed("rating", "known_rating")


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for customer bias and sample size."""
    return materialize_with_cleanup(
        spark,
        lambda: biases.bias_adjusted_ratings(read_table(spark, data_dir, "reviews")),
    )


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating effect of each complaint, topic and positive keyword, controlling for the others."""
    return keyword_effects.fit_keyword_effects(read_table(spark, data_dir, "reviews"))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every low-rated review with its assigned complaint topic."""
    return materialize_with_cleanup(
        spark, lambda: topics.complaint_topics(read_table(spark, data_dir, "reviews"))
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five unreviewed products by predicted rating."""
    tables = read_tables(spark, data_dir, "reviews", "customers", "products")
    return materialize_with_cleanup(
        spark, lambda: recommendations.recommend_products(*tables)
    )
