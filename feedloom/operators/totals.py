"""Additive rating totals, from which every average and count in the reports is derived.

Totals can be re-aggregated, so reports pre-aggregate reviews to one row per key before joining, and
incremental jobs add a batch's totals to stored ones without rereading history. Catalyst prunes the
totals that a report does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from feedloom.functions.ratings import (
    NEGATIVE_UP_TO,
    NEUTRAL_RATING,
    POSITIVE_FROM,
    rounded_ratio,
)

TOTAL_COLUMNS = ("reviews", "rated", "rating_sum", "positive", "neutral", "negative")


def aggregate_ratings(
    reviews: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` and any ``extra_aggs`` per key. Also supports streaming DataFrames."""
    rating = col("rating")
    return reviews.groupBy(*keys).agg(
        count("*").alias("reviews"),
        count(rating).alias("rated"),
        coalesce(F.sum(rating), lit(0)).alias("rating_sum"),
        count_if(rating >= POSITIVE_FROM).alias("positive"),
        count_if(rating == NEUTRAL_RATING).alias("neutral"),
        count_if(rating <= NEGATIVE_UP_TO).alias("negative"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def roll_up_totals(
    totals: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*keys).agg(
        *sum_columns(*TOTAL_COLUMNS),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def with_totals(
    df: DataFrame, reviews: DataFrame, join_key: str, **extra_aggs: Column
) -> DataFrame:
    """Left-join review totals onto ``df``, defaulting to 0 for rows without reviews."""
    return df.join(
        aggregate_ratings(reviews, join_key, **extra_aggs), join_key, "left"
    ).fillna(0, TOTAL_COLUMNS)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name."""
    return [F.sum(column).alias(column) for column in columns]


def avg_rating() -> Column:
    """Compute the mean of the non-null ratings from the totals, rounded to two decimal places."""
    return rounded_ratio(col("rating_sum"), col("rated"), 2).alias("avg_rating")
