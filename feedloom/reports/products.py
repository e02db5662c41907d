"""Rating reports per product and per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    lower,
    row_number,
    when,
)

from feedloom.functions.keywords import COMPLAINT_KEYWORDS, mentions
from feedloom.functions.ratings import POSITIVE_FROM, percentage
from feedloom.operators.totals import (
    avg_rating,
    aggregate_ratings,
    roll_up_totals,
    with_totals,
)


def best_first() -> list[Column]:
    """Return the ranking sort order: rounded average rating and review count descending, then product ID."""
    return [desc_nulls_last("avg_rating"), desc("total_reviews"), asc("product_id")]


def rank_products(
    product_totals: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products, given rating totals per ``product_id``."""
    product_stats = products.join(product_totals, "product_id").select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        "price",
        col("reviews").alias("total_reviews"),
        avg_rating(),
        col("positive").alias("positive_count"),
        col("negative").alias("negative_count"),
    )
    return product_stats.orderBy(*best_first()).limit(k)


def product_chart(
    product_totals: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products with their rank. The unpartitioned window processes only ``k`` rows."""
    position = row_number().over(Window.orderBy(*best_first())).alias("position")
    return rank_products(product_totals, products, k).select(
        position,
        "product_id",
        "product_name",
        "category",
        "total_reviews",
        "avg_rating",
    )


def top_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` reviewed products with the highest average rating."""
    return rank_products(aggregate_ratings(reviews, "product_id"), products, k)


def top_performing_products(
    reviews: DataFrame, products: DataFrame, min_rating: float = POSITIVE_FROM
) -> DataFrame:
    """Return products whose rounded average rating is at least ``min_rating``, highest rated first."""
    return (
        products.join(aggregate_ratings(reviews, "product_id"), "product_id")
        .select(
            "product_id",
            "name",
            "category",
            avg_rating(),
            col("reviews").alias("review_count"),
        )
        .filter(col("avg_rating") >= min_rating)
        .orderBy(desc("avg_rating"), "product_id")
    )


def _catalogue_by_rating(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_totals(products, reviews, "product_id")
        .withColumn("avg_rating", avg_rating())
        .withColumnsRenamed({"name": "product_name", "reviews": "total_reviews"})
        .orderBy(desc("avg_rating"), "product_id")
    )


def product_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the average rating and total, positive and negative counts for all products, reviewed or not."""
    return _catalogue_by_rating(reviews, products).select(
        "product_name",
        "category",
        "total_reviews",
        "avg_rating",
        col("positive").alias("positive_reviews"),
        col("negative").alias("negative_reviews"),
    )


def sentiment_by_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews per sentiment for every product. Unrated reviews count only towards the total."""
    return _catalogue_by_rating(reviews, products).select(
        "product_name",
        "category",
        "positive",
        "neutral",
        "negative",
        "total_reviews",
        "avg_rating",
    )


def category_satisfaction(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rating range, average and percentage of positive reviews per category, highest rated first."""
    product_totals = aggregate_ratings(
        reviews, "product_id", max_rating=F.max("rating"), min_rating=F.min("rating")
    )
    category_totals = roll_up_totals(
        products.join(product_totals, "product_id"),
        "category",
        max_rating=F.max("max_rating"),
        min_rating=F.min("min_rating"),
    )
    return category_totals.select(
        "category",
        col("reviews").alias("total_reviews"),
        avg_rating(),
        "max_rating",
        "min_rating",
        col("positive").alias("satisfied_customers"),
        percentage(col("positive"), col("reviews")).alias("satisfaction_rate_pct"),
    ).orderBy(desc("avg_rating"), "category")


def top_products_per_category(
    reviews: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per category, each with its most frequent complaint keyword.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``k``
    rows per category, even for large categories.
    """
    keyword_counts = {
        keyword: count_if(mentions(lower("comments"), keyword))
        for keyword in COMPLAINT_KEYWORDS
    }
    max_count = greatest(*COMPLAINT_KEYWORDS, lit(1))
    top_complaint = coalesce(
        *(when(col(keyword) == max_count, keyword) for keyword in COMPLAINT_KEYWORDS)
    )
    product_stats = products.join(
        aggregate_ratings(reviews, "product_id", **keyword_counts), "product_id"
    ).select(
        "category",
        "product_id",
        col("name").alias("product_name"),
        col("reviews").alias("total_reviews"),
        avg_rating(),
        top_complaint.alias("top_complaint"),
    )
    position = row_number().over(Window.partitionBy("category").orderBy(*best_first()))
    ranked_products = product_stats.select(
        "category", position.alias("position"), *product_stats.columns[1:]
    )
    return ranked_products.filter(col("position") <= k)
