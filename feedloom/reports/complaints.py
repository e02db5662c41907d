"""Keyword-based complaint reports. Each report scans the comments once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lit,
    lower,
    when,
)

from feedloom.functions.keywords import (
    COMPLAINT_KEYWORDS,
    NEGATIVE_KEYWORDS,
    FAULT_KEYWORDS,
    POSITIVE_KEYWORDS,
    TOPIC_KEYWORDS,
    mentions,
)
from feedloom.functions.periods import month_label, month_number, month_start
from feedloom.functions.ratings import NEGATIVE_UP_TO, POSITIVE_FROM
from feedloom.functions.text import words
from feedloom.operators.totals import sum_columns


def _count_keyword_matches(*keywords: str) -> Column:
    """Count the reviews that mention any of the keywords. Evaluates to null on empty input."""
    return F.sum(when(mentions(col("lowered"), *keywords), 1).otherwise(0))


def _with_lowercase_comments(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("lowered", lower("comments"))


def complaint_keyword_counts(
    reviews: DataFrame, keywords: Sequence[str] = FAULT_KEYWORDS
) -> DataFrame:
    """Return a single row with the number of reviews that mention each complaint keyword."""
    return _with_lowercase_comments(reviews).agg(
        *(_count_keyword_matches(keyword).alias(keyword) for keyword in keywords),
        _count_keyword_matches("average").alias("average_mentions"),
        count("*").alias("total_reviews"),
    )


def topic_keyword_counts(
    reviews: DataFrame, topics: Sequence[str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Return a single row of review counts for each topic and for positive and negative keywords."""
    return _with_lowercase_comments(reviews).agg(
        *(_count_keyword_matches(topic).alias(f"{topic}_mentions") for topic in topics),
        _count_keyword_matches(*POSITIVE_KEYWORDS).alias("positive_keyword_mentions"),
        _count_keyword_matches(*NEGATIVE_KEYWORDS).alias("negative_keyword_mentions"),
    )


def complaints_by_category(
    reviews: DataFrame, products: DataFrame, keywords: Sequence[str] = FAULT_KEYWORDS
) -> DataFrame:
    """Count keyword mentions per category. A review with several keywords counts once in the total."""
    product_counts = (
        _with_lowercase_comments(reviews)
        .groupBy("product_id")
        .agg(
            count("*").alias("total_reviews"),
            *(_count_keyword_matches(keyword).alias(keyword) for keyword in keywords),
            _count_keyword_matches(*keywords).alias("total_complaint_mentions"),
        )
    )
    return (
        product_counts.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(*sum_columns("total_reviews", *keywords, "total_complaint_mentions"))
        .orderBy(desc("total_complaint_mentions"), "category")
    )


def complaint_windows(
    reviews: DataFrame,
    products: DataFrame,
    window_days: int = 7,
    keywords: Sequence[str] = FAULT_KEYWORDS,
) -> DataFrame:
    """Count mentions per category and keyword in windows of ``window_days`` days that slide by one day.

    Reviews are pre-aggregated by day, so only the daily counts are exploded into overlapping windows.
    """
    daily_counts = (
        _with_lowercase_comments(reviews.filter(col("review_date").isNotNull()))
        .groupBy("product_id", "review_date")
        .agg(*(_count_keyword_matches(keyword).alias(keyword) for keyword in keywords))
        .filter(greatest(*keywords, lit(0)) > 0)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "review_date")
        .agg(*sum_columns(*keywords))
    )
    window_starts = array(
        *(date_sub("review_date", offset) for offset in range(window_days))
    )
    return (
        daily_counts.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "category")
        .agg(*sum_columns(*keywords))
        .unpivot(["window_start", "category"], list(keywords), "keyword", "mentions")
        .filter(col("mentions") > 0)
    )


def complaint_spikes(
    reviews: DataFrame,
    products: DataFrame,
    spike_factor: int = 2,
    baseline_months: int = 3,
    min_complaints: int = 3,
    min_baseline_reviews: int = 5,
) -> DataFrame:
    """Find months when a product's complaint rate was at least ``spike_factor`` times its trailing baseline.

    The window runs over one row per product and month, so popular products do not cause skew.
    """
    monthly_counts = (
        _with_lowercase_comments(reviews.filter(col("review_date").isNotNull()))
        .groupBy("product_id", month_number("review_date").alias("month_number"))
        .agg(
            count("*").alias("review_count"),
            _count_keyword_matches(*FAULT_KEYWORDS).alias("complaints"),
        )
    )
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy("month_number")
        .rangeBetween(-baseline_months, -1)
    )
    with_baseline = monthly_counts.withColumns(
        {
            "baseline_reviews": F.sum("review_count").over(baseline_window),
            "baseline_complaints": F.sum("complaints").over(baseline_window),
        }
    )
    # Cross-multiply the rates as decimals to avoid rounding and overflow.
    scaled_rate = col("complaints").cast("decimal(18,0)") * col("baseline_reviews")
    scaled_baseline_rate = col("baseline_complaints").cast("decimal(18,0)") * col(
        "review_count"
    )
    spikes = with_baseline.filter(
        (col("complaints") >= min_complaints)
        & (col("baseline_reviews") >= min_baseline_reviews)
        & (scaled_rate >= scaled_baseline_rate * spike_factor)
    )
    return spikes.join(products, "product_id").select(
        "product_id",
        month_label(month_start(col("month_number"))).alias("month"),
        col("name").alias("product_name"),
        "review_count",
        "complaints",
        "baseline_reviews",
        "baseline_complaints",
    )


def discover_complaint_keywords(
    reviews: DataFrame, k: int = 50, min_reviews: int = 5, min_per_thousand: int = 1
) -> DataFrame:
    """Return the ``k`` words with the highest odds of appearing in low-rated versus high-rated reviews.

    A word must occur in at least ``min_reviews`` low-rated reviews, and in at least ``min_per_thousand``
    of every thousand, so that rare misspellings do not dominate the ranking.
    """
    is_negative = col("rating") <= NEGATIVE_UP_TO
    is_positive = col("rating") >= POSITIVE_FROM
    total_negative = reviews.filter(is_negative).agg(count("*")).scalar()
    word_counts = (
        reviews.filter(is_negative | is_positive)
        .select("rating", explode(array_distinct(words("comments"))).alias("word"))
        .groupBy("word")
        .agg(
            count_if(is_negative).alias("negative_reviews"),
            count_if(is_positive).alias("positive_reviews"),
        )
    )
    negative_count = col("negative_reviews")
    return (
        word_counts.filter(
            (negative_count >= min_reviews)
            & (negative_count * 1000 >= total_negative * min_per_thousand)
        )
        .withColumn("odds", (negative_count + 1) / (col("positive_reviews") + 1))
        .withColumn("already_listed", mentions(col("word"), *COMPLAINT_KEYWORDS))
        .orderBy(desc("odds"), desc("negative_reviews"), "word")
        .limit(k)
    )
