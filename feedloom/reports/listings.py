"""Review-level listings enriched with customer and product details.

Every sort uses ``review_id`` as the final tiebreaker. This makes the order deterministic and lets the
range partitioner split rows with the same rating, since ``rating`` has low cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, lower

from feedloom.execution import fits_broadcast, evaluate_once, materialize_shuffle
from feedloom.functions.keywords import COMPLAINT_KEYWORDS, complaint_type
from feedloom.functions.ratings import NEGATIVE_UP_TO, sentiment
from feedloom.operators.joins import lookup


def attach_customers(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join reviews to customers, adding ``has_customer``, ``customer_name``, ``email`` and ``region``.

    Pass the result as ``reviews`` to reuse this join across multiple listings.
    """
    customer_lookup = customers.select(
        "customer_id",
        lit(True).alias("has_customer"),
        col("name").alias("customer_name"),
        "email",
        "region",
    )
    joined = lookup(
        reviews, customer_lookup, "customer_id", "left", row_id="review_id"
    ).fillna(False, "has_customer")
    return joined if fits_broadcast(customer_lookup) else materialize_shuffle(joined)


def with_customer(
    reviews: DataFrame,
    customers: DataFrame,
    *extra_columns: str,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Return the reviews that match a customer, with ``customer_name`` and ``extra_columns``."""
    if "has_customer" in reviews.columns:
        return reviews.filter("has_customer")
    customer_lookup = customers.select(
        "customer_id", col("name").alias("customer_name"), *extra_columns
    )
    return lookup(
        reviews, customer_lookup, "customer_id", row_id="review_id", keys_like=keys_like
    )


def with_product(
    reviews: DataFrame,
    products: DataFrame,
    *extra_columns: str,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join reviews to products, adding ``product_name`` and ``extra_columns``."""
    product_lookup = products.select(
        "product_id", col("name").alias("product_name"), *extra_columns
    )
    return lookup(
        reviews,
        product_lookup,
        "product_id",
        "left",
        row_id="review_id",
        keys_like=keys_like,
    )


def low_rated_with_contact(
    reviews: DataFrame, customers: DataFrame, max_rating: int = NEGATIVE_UP_TO
) -> DataFrame:
    """Return reviews rated ``max_rating`` or less with the customer's name and email, unsorted."""
    return with_customer(
        reviews.filter(col("rating") <= max_rating), customers, "email"
    )


def reviews_with_customers(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return reviews with the customer's name and region, sorted by descending rating and date."""
    return (
        with_customer(reviews, customers, "region")
        .select(
            "review_id",
            "customer_name",
            "region",
            "rating",
            "comments",
            "review_date",
            "source",
        )
        .orderBy(desc("rating"), desc("review_date"), "review_id")
    )


def negative_feedback(
    reviews: DataFrame, customers: DataFrame, max_rating: int = NEGATIVE_UP_TO
) -> DataFrame:
    """Return low-rated reviews with the customer's contact details, lowest rated first."""
    return (
        low_rated_with_contact(reviews, customers, max_rating)
        .orderBy("rating", "review_id")
        .select(
            col("customer_name").alias("name"), "email", "rating", "comments", "source"
        )
    )


def review_sentiment(
    reviews: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return reviews with their rating-based sentiment, highest rated first."""
    return (
        with_product(
            with_customer(reviews, customers, "region"), products, keys_like=reviews
        )
        .select(
            "review_id",
            "customer_name",
            "region",
            "product_name",
            "rating",
            "comments",
            "source",
        )
        .orderBy(desc("rating"), "review_id")
        .withColumn("sentiment", sentiment(col("rating")))
    )


def complaint_reviews(
    reviews: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keywords: Sequence[str] = COMPLAINT_KEYWORDS,
) -> DataFrame:
    """Return reviews that mention a complaint keyword, with their complaint type.

    Rows are sorted by ascending rating, then by descending date.
    """
    complaints = (
        reviews.withColumn("lowered", lower("comments"))
        .withColumn(
            "complaint_type", evaluate_once(complaint_type(col("lowered"), keywords))
        )
        .filter(col("complaint_type").isNotNull())
    )
    enriched_complaints = with_customer(
        complaints, customers, "region", keys_like=reviews
    )
    return (
        with_product(enriched_complaints, products, "category", keys_like=reviews)
        .select(
            "review_id",
            "customer_name",
            "region",
            "product_name",
            "category",
            "rating",
            "comments",
            "source",
            "review_date",
            "complaint_type",
        )
        .orderBy("rating", desc("review_date"), "review_id")
    )
