"""Clean values in the stored tables. Each step is idempotent and preserves all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, struct, trim

from feedloom.functions.ratings import clamp, is_valid_rating
from feedloom.functions.text import fold
from feedloom.operators.joins import lookup

UNKNOWN_REGION = "Unknown"


def fill_unknown_region(customers: DataFrame) -> DataFrame:
    """Replace null or empty regions with ``Unknown``. Whitespace-only regions are left unchanged."""
    return customers.withColumn(
        "region", coalesce(nullif("region", lit("")), lit(UNKNOWN_REGION))
    )


def clamp_ratings(reviews: DataFrame) -> DataFrame:
    """Clamp ratings to the valid range, preserving nulls."""
    return reviews.withColumn(
        "rating", clamp(col("rating")).cast(reviews.schema["rating"].dataType)
    )


def trim_comments(reviews: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from comments. Other whitespace is preserved."""
    return reviews.withColumn("comments", trim("comments"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Clamp the ratings and trim the comments."""
    return trim_comments(clamp_ratings(reviews))


def needs_cleaning() -> Column:
    """Return a predicate matching reviews that ``clean_reviews`` would change."""
    return ~is_valid_rating(col("rating")) | (col("comments") != trim("comments"))


def standardize_labels(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Normalize labels that differ only in case or accents to their most frequent spelling.

    Reports group by exact text. Run this on regions, categories or sources first so that ``North``
    and ``north`` are grouped together.
    """
    label_counts = df.groupBy(column).count()
    canonical_labels = label_counts.groupBy(fold(column).alias("label_key")).agg(
        min_by(column, struct(-col("count"), column)).alias("commonest")
    )
    keyed = df.withColumn("label_key", fold(column))
    joined = lookup(keyed, canonical_labels, "label_key", "left", row_id=row_id)
    return joined.withColumn(column, col("commonest")).select(*df.columns)
