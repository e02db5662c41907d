"""Overall sentiment reports based on ratings and comment keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, lower, struct

from feedloom.functions.keywords import keyword_tone
from feedloom.functions.ratings import percentage, sentiment


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Return the count and percentage of reviews per sentiment, most frequent first."""
    counts = reviews.groupBy(sentiment(col("rating")).alias("sentiment")).agg(
        count("*").alias("review_count")
    )
    # There are at most three sentiments, so collecting them into one row is safe.
    counts_with_total = counts.agg(
        collect_list(struct("sentiment", "review_count")).alias("counts"),
        F.sum("review_count").alias("total"),
    )
    return (
        counts_with_total.select(inline("counts"), "total")
        .withColumn("percentage", percentage(col("review_count"), col("total")))
        .drop("total")
        .orderBy(desc("review_count"), "sentiment")
    )


def sentiment_keyword_agreement(reviews: DataFrame) -> DataFrame:
    """Return the keyword tone distribution per rating-based sentiment, to evaluate the keyword lists."""
    counts = (
        reviews.withColumn("lowered", lower("comments"))
        .groupBy(
            sentiment(col("rating")).alias("sentiment"),
            keyword_tone(col("lowered")).alias("keyword_tone"),
        )
        .agg(count("*").alias("review_count"))
    )
    sentiment_total = F.sum("review_count").over(Window.partitionBy("sentiment"))
    return counts.withColumn(
        "percentage", percentage(col("review_count"), sentiment_total)
    )
