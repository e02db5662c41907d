"""Approximate reports that shuffle fixed-size sketches instead of keys or text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from feedloom.functions.periods import month_label, month_number, month_start
from feedloom.functions.ratings import NEGATIVE_UP_TO
from feedloom.functions.text import fold, words
from feedloom.operators.totals import with_totals

# Per-task sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 512


def approx_duplicate_audit(reviews: DataFrame, lg_config_k: int = 17) -> DataFrame:
    """Estimate the duplicate count per source with a HyperLogLog sketch (0.3% standard error)."""
    review_hash = xxhash64("customer_id", col("comments").isNull(), fold("comments"))
    source_estimates = (
        reviews.select("source", review_hash.alias("review_hash"))
        .groupBy("source", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("review_hash", lg_config_k).alias("sketch"),
        )
        .groupBy("source")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
    distinct_estimate = least("estimate", "total_reviews")
    return source_estimates.select(
        "source",
        "total_reviews",
        distinct_estimate.alias("distinct_estimate"),
        (col("total_reviews") - distinct_estimate).alias("duplicates_estimate"),
    )


def approx_region_reviewers(
    reviews: DataFrame, customers: DataFrame, lg_nom_entries: int = 13
) -> DataFrame:
    """Estimate the number of distinct reviewers per region by month, by year and overall.

    Monthly theta sketches are merged into the longer periods. A merged sketch keeps the smallest
    hashes, so it is unaffected by row order or duplicates. The standard error is 1.1%.
    """
    monthly_activity = (
        reviews.filter(col("review_date").isNotNull())
        .groupBy("customer_id", month_number("review_date").alias("month_number"))
        .count()
    )
    monthly_sketches = (
        monthly_activity.join(customers.select("customer_id", "region"), "customer_id")
        .groupBy("region", "month_number")
        .agg(
            F.sum("count").alias("count"),
            theta_sketch_agg("customer_id", lg_nom_entries).alias("sketch"),
        )
    )
    month = month_label(month_start(col("month_number")))
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("count").alias("review_count"),
            theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries)).alias(
                "reviewers"
            ),
        )
    )


def approx_engagement_quantiles(
    reviews: DataFrame, customers: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of reviews per customer in each region.

    Each estimate is an observed review count with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "reviews", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_totals(customers, reviews, "customer_id")
        .groupBy("region")
        .agg(
            count("*").alias("customer_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_complaint_words(
    reviews: DataFrame,
    min_support: float = 0.005,
    tolerance: float = 0.001,
    min_word_length: int = 4,
) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support`` in low-rated reviews.

    A frequent-items sketch estimates each relative frequency to within ``tolerance / 2``.
    Every word at or above ``min_support`` is reported, and none below ``min_support - tolerance``.
    """
    threshold = min_support - tolerance / 2
    # A sketch that tracks n items has a count error below 3 / n of its input size.
    max_items_tracked = lit(round(3 / (tolerance / 2)))
    tokens = reviews.filter(col("rating") <= NEGATIVE_UP_TO).select(
        explode(words("comments", min_word_length)).alias("word")
    )
    partial_sketches = tokens.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("word"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("all_words"),
    )
    # Without a grouping key, an empty partition would produce an empty sketch that cannot be merged.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("all_words").alias("all_words"),
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / threshold))
    )
    return (
        merged_sketch.select(inline(frequent_items), "all_words")
        .filter(col("count") >= col("all_words") * threshold)
        .select(col("item").alias("word"), col("count").alias("occurrences"))
    )
