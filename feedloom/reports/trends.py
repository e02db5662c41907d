"""Review volume and ratings over time. Undated reviews and empty periods are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, quarter, year

from feedloom.functions.periods import month_label, month_number, month_start
from feedloom.functions.ratings import rounded_ratio
from feedloom.operators.totals import avg_rating, aggregate_ratings, roll_up_totals


def monthly_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ratings by calendar month (``month_number`` and its label ``month``) and ``keys``."""
    dated_reviews = reviews.filter(col("review_date").isNotNull())
    totals = aggregate_ratings(
        dated_reviews, month_number("review_date").alias("month_number"), *keys
    )
    return totals.withColumn("month", month_label(month_start(col("month_number"))))


def rating_trend(totals: DataFrame) -> DataFrame:
    """Derive review volume, average rating, and positive and negative counts from monthly totals."""
    return totals.select(
        "month",
        col("reviews").alias("review_count"),
        avg_rating(),
        col("positive").alias("positive_reviews"),
        col("negative").alias("negative_reviews"),
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Return review volume, average rating, and positive and negative counts per month."""
    return rating_trend(monthly_totals(reviews)).orderBy("month")


def source_trend(totals: DataFrame) -> DataFrame:
    """Derive review volume and average rating from totals grouped by month and source."""
    trend = totals.select(
        "month", "source", col("reviews").alias("review_count"), avg_rating()
    )
    return trend.orderBy("month", "source")


def monthly_trend_by_source(reviews: DataFrame) -> DataFrame:
    """Return review volume and average rating per month and feedback source."""
    return source_trend(monthly_totals(reviews, "source"))


def quarterly_trend(reviews: DataFrame) -> DataFrame:
    """Return review volume and average rating per calendar quarter, labelled like ``Q1-2024``."""
    review_date = col("review_date")
    totals = aggregate_ratings(
        reviews.filter(review_date.isNotNull()),
        year(review_date).alias("year"),
        quarter(review_date).alias("quarter"),
    )
    return totals.select(
        "year",
        "quarter",
        format_string("Q%d-%d", "quarter", "year").alias("period"),
        col("reviews").alias("review_count"),
        avg_rating(),
    ).orderBy("year", "quarter")


def category_monthly_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly volume and rating per category, with the volume change and a three-month rolling average.

    The windows use range frames over calendar months, so a month without reviews counts as zero and is not skipped.
    """
    product_totals = monthly_totals(reviews, "product_id").join(products, "product_id")
    category_window = Window.partitionBy("category").orderBy("month_number")
    previous_count = coalesce(
        F.sum("reviews").over(category_window.rangeBetween(-1, -1)), lit(0)
    )
    rolling_window = category_window.rangeBetween(-2, 0)
    three_month_average = rounded_ratio(
        F.sum("rating_sum").over(rolling_window), F.sum("rated").over(rolling_window), 2
    )
    return roll_up_totals(product_totals, "category", "month_number").select(
        "category",
        month_label(month_start(col("month_number"))).alias("month"),
        col("reviews").alias("review_count"),
        avg_rating(),
        (col("reviews") - previous_count).alias("count_change"),
        three_month_average.alias("avg_rating_3m"),
    )
