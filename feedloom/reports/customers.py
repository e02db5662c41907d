"""Engagement reports per region and per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lower, struct, when

from feedloom.functions.keywords import COMPLAINT_KEYWORDS, mentions
from feedloom.operators.totals import (
    avg_rating,
    aggregate_ratings,
    roll_up_totals,
    with_totals,
)


def _aggregate_by_region(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    customer_totals = with_totals(customers, reviews, "customer_id")
    return roll_up_totals(
        customer_totals, "region", unique_customers=count("*")
    ).select(
        "region",
        "unique_customers",
        col("reviews").alias("total_reviews"),
        avg_rating(),
        col("positive").alias("positive_reviews"),
    )


def region_engagement(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customer count, review counts and average rating per region, highest rated first.

    The customer count includes customers with no reviews.
    """
    return _aggregate_by_region(reviews, customers).orderBy(
        desc("avg_rating"), "region"
    )


def reviews_per_region(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the review count and average rating per region, sorted by descending review count."""
    region_stats = _aggregate_by_region(reviews, customers).select(
        "region", "total_reviews", "avg_rating"
    )
    return region_stats.orderBy(desc("total_reviews"), "region")


def customer_feedback_profile(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer with their review count, date range, ratings and complaint count.

    Reviews are pre-aggregated by customer and product, which gives the distinct product count and
    reduces skew by spreading very active customers across tasks.
    """
    is_complaint = mentions(col("lowered"), *COMPLAINT_KEYWORDS)
    has_date_and_rating = col("review_date").isNotNull() & col("rating").isNotNull()
    customer_product_totals = aggregate_ratings(
        reviews.withColumn("lowered", lower("comments")).withColumn(
            "complains", is_complaint
        ),
        "customer_id",
        "product_id",
        first_review_date=F.min("review_date"),
        last_review_date=F.max("review_date"),
        latest=F.max(
            when(has_date_and_rating, struct("review_date", "review_id", "rating"))
        ),
        complaint_reviews=count_if("complains"),
    )
    customer_totals = roll_up_totals(
        customer_product_totals,
        "customer_id",
        products_reviewed=count("product_id"),
        first_review_date=F.min("first_review_date"),
        last_review_date=F.max("last_review_date"),
        latest=F.max("latest"),
        complaint_reviews=F.sum("complaint_reviews"),
    )
    profiles = customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "region",
        col("reviews").alias("total_reviews"),
        "products_reviewed",
        avg_rating(),
        "first_review_date",
        "last_review_date",
        col("latest.rating").alias("latest_rating"),
        "complaint_reviews",
    )
    return profiles.fillna(
        0, ["total_reviews", "products_reviewed", "complaint_reviews"]
    )
