"""Entry points that run each report against a directory of Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.execution import materialize_with_cleanup
from feedloom.operators import identities
from feedloom.operators.cleaning import standardize_labels
from feedloom.operators.staging import build_staged_reviews
from feedloom.operators.validation import check_customer_exists, validate_feeds
from feedloom.reports import (
    audits,
    complaints,
    customers,
    duplicates,
    estimates,
    feeds,
    listings,
    products,
    sentiment,
    trends,
    views,
)
from feedloom.schemas import DEFAULT_LOAD_DATE, EXTERNAL, WEB
from feedloom.sources.tables import read_feeds, read_staging, read_table, read_tables


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest average rating."""
    return products.top_products(*read_tables(spark, data_dir, "reviews", "products"))


def top_performing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products whose average rating is at least 4."""
    return products.top_performing_products(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and total, positive and negative review counts for every product."""
    return products.product_ratings(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive, neutral and negative review counts and average rating for every product."""
    return products.sentiment_by_product(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def category_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating range, average rating and satisfaction rate per product category."""
    return products.category_satisfaction(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products per category, each with its most frequent complaint."""
    return products.top_products_per_category(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def region_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, total and positive review counts, and average rating per region."""
    return customers.region_engagement(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def reviews_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per region, sorted by descending review count."""
    return customers.reviews_per_region(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def customer_feedback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review activity, average and latest rating, and complaint count per customer."""
    return customers.customer_feedback_profile(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def complaint_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that mention each complaint keyword."""
    return complaints.complaint_keyword_counts(read_table(spark, data_dir, "reviews"))


def topic_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews about delivery, quality, service or price, and those with positive or negative keywords."""
    return complaints.topic_keyword_counts(read_table(spark, data_dir, "reviews"))


def complaints_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaint keyword mentions per product category."""
    return complaints.complaints_by_category(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months when a product's complaint rate was at least twice that of the previous three months."""
    return complaints.complaint_spikes(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def discover_complaint_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty words most associated with low-rated reviews, as candidate complaint keywords."""
    return complaints.discover_complaint_keywords(
        read_table(spark, data_dir, "reviews")
    )


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of reviews per sentiment."""
    return sentiment.sentiment_summary(read_table(spark, data_dir, "reviews"))


def sentiment_keyword_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating-based sentiment with keyword tone to assess the reliability of the keyword lists."""
    return sentiment.sentiment_keyword_agreement(read_table(spark, data_dir, "reviews"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review volume, average rating, and positive and negative counts per month."""
    return trends.monthly_trend(read_table(spark, data_dir, "reviews"))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review volume and average rating per calendar quarter."""
    return trends.quarterly_trend(read_table(spark, data_dir, "reviews"))


def monthly_trend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review volume and average rating per month and feedback source."""
    return trends.monthly_trend_by_source(read_table(spark, data_dir, "reviews"))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and rating per category, with the volume change and a three-month moving average."""
    return trends.category_monthly_trend(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def reviews_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with the customer's name and region, sorted by descending rating and date."""
    return listings.reviews_with_customers(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews rated 2 or less, with the customer's contact details."""
    return listings.negative_feedback(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews labelled Positive, Neutral or Negative, with customer and product details."""
    return listings.review_sentiment(
        *read_tables(spark, data_dir, "reviews", "customers", "products")
    )


def complaint_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that mention a complaint keyword, with their customer, product and complaint type."""
    return listings.complaint_reviews(
        *read_tables(spark, data_dir, "reviews", "customers", "products")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers, products and reviews."""
    return audits.row_counts(
        *read_tables(spark, data_dir, "reviews", "customers", "products")
    )


def orphaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews with no matching customer."""
    return audits.orphaned_reviews(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings outside the range 1 to 5."""
    return audits.invalid_ratings(read_table(spark, data_dir, "reviews"))


def null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews with a null date."""
    return audits.null_dates(read_table(spark, data_dir, "reviews"))


def duplicates_by_concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate reviews, treating any review with a null source or comment as a duplicate."""
    return audits.duplicates_by_concat_key(read_table(spark, data_dir, "reviews"))


def duplicates_by_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and possibly duplicate reviews using null-safe comparison."""
    return audits.duplicates_by_tuple(read_table(spark, data_dir, "reviews"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per stored rating."""
    return audits.rating_distribution(read_table(spark, data_dir, "reviews"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per stored rating, with a label for each rating."""
    return audits.rating_histogram(read_table(spark, data_dir, "reviews"))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table rows, duplicate reviews, orphaned reviews, invalid ratings and null dates."""
    return audits.integrity_audit(
        *read_tables(spark, data_dir, "reviews", "customers", "products")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a key, not-null, range, foreign-key or length constraint."""
    return audits.constraint_violations(
        *read_tables(spark, data_dir, "reviews", "customers", "products")
    )


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate reviews and the review to keep."""
    return duplicates.duplicate_review_groups(read_table(spark, data_dir, "reviews"))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that a customer posted through multiple sources."""
    return duplicates.cross_source_duplicates(read_table(spark, data_dir, "reviews"))


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost estimate of the duplicate review count per source."""
    return estimates.approx_duplicate_audit(read_table(spark, data_dir, "reviews"))


def approx_region_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per region by month, by year and overall."""
    return estimates.approx_region_reviewers(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of reviews per customer in each region."""
    return estimates.approx_engagement_quantiles(
        *read_tables(spark, data_dir, "reviews", "customers")
    )


def approx_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in low-rated reviews, with approximate counts."""
    return estimates.approx_complaint_words(read_table(spark, data_dir, "reviews"))


def v_full_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of every review with its customer, product and sentiment."""
    return views.register_view(
        spark, "v_full_feedback", partial(read_table, spark, data_dir)
    )


def v_top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of products whose average rating is at least 4."""
    return views.register_view(
        spark, "v_top_rated_products", partial(read_table, spark, data_dir)
    )


def v_flagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of low-rated reviews with contact details."""
    return views.register_view(
        spark, "v_flagged_reviews", partial(read_table, spark, data_dir)
    )


def v_analysis_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of every review with calendar fields, sentiment and complaint type."""
    return views.register_view(
        spark, "v_analysis_full", partial(read_table, spark, data_dir)
    )


def region_engagement_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per region, ignoring case and accents when grouping region names."""
    reviews_df, customers_df = read_tables(spark, data_dir, "reviews", "customers")
    return customers.region_engagement(
        reviews_df, standardize_labels(customers_df, "region", row_id="customer_id")
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged web and external rows that were loaded once, repeatedly or never."""
    staged_reviews = build_staged_reviews(
        read_staging(spark, data_dir, WEB, EXTERNAL), DEFAULT_LOAD_DATE
    )
    return duplicates.staging_reconciliation(
        staged_reviews, *read_tables(spark, data_dir, "reviews", "customers")
    )


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records and affected files per source and validation rule."""
    records = validate_feeds(read_feeds(spark, data_dir)).drop("context")
    customers_df = read_table(spark, data_dir, "customers")
    return feeds.reject_reason_summary(check_customer_exists(records, customers_df))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a source delivered more than once, for follow-up with the sender."""
    return feeds.resent_files(read_feeds(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys and their JSON types in the archived web payloads."""
    return feeds.payload_key_profile(read_table(spark, data_dir, "raw_web_feedback"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and staged customer IDs that are linked by shared email addresses."""
    tables = read_tables(spark, data_dir, "customers", "temp_survey")
    return materialize_with_cleanup(
        spark, lambda: identities.customer_identity_groups(*tables)
    )
