"""Duplicate review and staging reconciliation reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    least,
    lit,
    lower,
    size,
    struct,
    when,
)

from feedloom.execution import union_all
from feedloom.functions.text import fold, null_to_empty, strip
from feedloom.operators.duplicates import REVIEW_KEY, with_review_key
from feedloom.schemas import EXTERNAL, SOURCES, WEB


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    """Return one row per group of duplicate reviews, showing the one to keep (lowest ``review_id``)."""
    groups = (
        with_review_key(reviews)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.min(struct("review_id", "source", "comments")).alias("first"),
            F.max("review_id").alias("last_review_id"),
            count("*").alias("copies"),
            # Ratings are one byte wide, so the set holds at most 256 values.
            size(collect_set("rating")).cast("bigint").alias("distinct_ratings"),
        )
    )
    return groups.filter(col("copies") > 1).select(
        col("first.review_id").alias("first_review_id"),
        "customer_id",
        "first.source",
        "first.comments",
        "last_review_id",
        "copies",
        "distinct_ratings",
    )


def cross_source_duplicates(reviews: DataFrame) -> DataFrame:
    """Find comments that a customer posted through multiple sources. Loads do not deduplicate these."""
    normalized_reviews = reviews.withColumns(
        {"source": lower("source"), "comments": strip("comments")}
    ).filter(col("source").isin(*SOURCES) & (col("comments") != ""))
    source_labels = [
        when(bool_or(col("source") == source), source) for source in sorted(SOURCES)
    ]
    keyed_reviews = with_review_key(normalized_reviews, texts=["comments"])
    groups = keyed_reviews.groupBy(*REVIEW_KEY).agg(
        F.min(struct("review_id", "comments")).alias("first"),
        concat_ws(",", *source_labels).alias("sources"),
        count("*").alias("review_count"),
        (~F.min("rating").eqNullSafe(F.max("rating"))).alias("ratings_differ"),
    )
    return groups.filter(col("sources").contains(",")).select(
        col("first.review_id").alias("first_review_id"),
        "customer_id",
        "first.comments",
        "sources",
        "review_count",
        "ratings_differ",
    )


def _build_staged_aggregates() -> list[Column]:
    return [
        F.sum("staged_rows").alias("staged_rows"),
        F.min("first_staged_id").alias("first_staged_id"),
    ]


def staging_reconciliation(
    staged_reviews: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count staged web and external rows by status: loaded once, repeatedly or never (with the reason).

    Staged and stored rows are unioned and matched in one aggregation, so the join processes only
    a few rows per customer.
    """
    stored_reviews = reviews.withColumn("source", fold("source")).filter(
        col("source").isin(WEB, EXTERNAL)
    )
    combined_reviews = union_all(
        [
            staged_reviews.select("customer_id", "source", "comments", "staged_id"),
            stored_reviews.select("customer_id", "source", "comments", "review_id"),
        ]
    )
    load_counts = (
        with_review_key(
            combined_reviews.withColumn("comments", null_to_empty(strip("comments")))
        )
        .groupBy(*REVIEW_KEY, "source")
        .agg(
            count("staged_id").alias("staged_rows"),
            F.min("staged_id").alias("first_staged_id"),
            least(count("review_id"), lit(2)).alias("loads"),
        )
        .filter(col("staged_rows") > 0)
    )
    customer_counts = load_counts.groupBy("customer_id", "source", "loads").agg(
        *_build_staged_aggregates()
    )
    status = (
        when(col("customer_id").isNull(), "no_customer_id")
        .when(col("known").isNull(), "unknown_customer")
        .when(col("loads") == 0, "not_loaded")
        .when(col("loads") == 1, "loaded_once")
        .otherwise("loaded_repeatedly")
    )
    return (
        customer_counts.join(
            customers.select("customer_id", lit(True).alias("known")),
            "customer_id",
            "left",
        )
        .groupBy("source", status.alias("status"))
        .agg(*_build_staged_aggregates())
    )
