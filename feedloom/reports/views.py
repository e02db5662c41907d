"""Reusable views for ad-hoc SQL.

Each view is defined in SQL over the base views of the core tables, which Spark resolves on every query.
Defining a view therefore reads no data, and results always reflect the current base views.
Adaptive query execution handles skewed join keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.keywords import COMPLAINT_KEYWORDS, COMPLAINT_LABELS
from feedloom.functions.ratings import NEGATIVE_UP_TO, NEUTRAL_RATING, POSITIVE_FROM
from feedloom.schemas import CORE_TABLES
from feedloom.sources.store import register_base_views

FLAGGED_COLUMNS = (
    "review_id",
    "customer_name",
    "email",
    "rating",
    "comments",
    "source",
    "review_date",
)

# Reviews joined to their customer and product details. An unmatched product_id is returned as null.
_FEEDBACK_SQL = """
    SELECT review_id, customer_id, customer.name AS customer_name, email, region, product.product_id,
           product.name AS product_name, category, price, rating, comments, review_date, source
    FROM feedback_reviews review
    JOIN feedback_customers customer USING (customer_id)
    LEFT JOIN feedback_products product ON product.product_id = review.product_id
"""
_SENTIMENT_SQL = f"if(rating >= {POSITIVE_FROM}, 'Positive', if(rating = {NEUTRAL_RATING}, 'Neutral', 'Negative'))"
_COMPLAINT_TYPES_SQL = ", ".join(
    f"if(contains(lowered, '{keyword}'), '{COMPLAINT_LABELS.get(keyword, keyword)}', NULL)"
    for keyword in COMPLAINT_KEYWORDS
)

VIEWS = {
    # All reviews by known customers, with customer details, product details and sentiment.
    "v_full_feedback": f"SELECT *, {_SENTIMENT_SQL} AS sentiment_label FROM ({_FEEDBACK_SQL})",
    # The same reviews with calendar fields, sentiment and complaint type.
    "v_analysis_full": f"""
        SELECT * EXCEPT (lowered), substring_index(string(review_date), '-', 2) AS review_month,
               quarter(review_date) AS review_quarter, year(review_date) AS review_year,
               {_SENTIMENT_SQL} AS sentiment, coalesce({_COMPLAINT_TYPES_SQL}) AS complaint_type
        FROM (SELECT *, lower(comments) AS lowered FROM ({_FEEDBACK_SQL}))
    """,
    # Products whose average rating (rounded as a decimal) meets the positive threshold, highest first.
    "v_top_rated_products": f"""
        SELECT product_id, name, category, review_count, avg_rating
        FROM feedback_products JOIN (
            SELECT product_id, count(*) AS review_count,
                   double(round(try_divide(sum(rating)::DECIMAL(20, 0), count(rating)), 2)) AS avg_rating
            FROM feedback_reviews GROUP BY product_id
        ) USING (product_id)
        WHERE avg_rating >= {POSITIVE_FROM}
        ORDER BY avg_rating DESC, product_id
    """,
    # Low-rated reviews with contact details for follow-up, lowest rating first.
    "v_flagged_reviews": f"""
        SELECT {", ".join(FLAGGED_COLUMNS)}
        FROM feedback_reviews
        JOIN (SELECT customer_id, name AS customer_name, email FROM feedback_customers) USING (customer_id)
        WHERE rating <= {NEGATIVE_UP_TO}
        ORDER BY rating, review_id
    """,
}


def define_view(spark: SparkSession, name: str) -> DataFrame:
    """Create or replace the named temporary view over the current base views, and return it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {VIEWS[name]}")
    return spark.table(name)


def register_view(
    spark: SparkSession, name: str, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Register the named temporary view over the tables loaded by ``read_table``, and return it."""
    register_base_views(
        spark,
        read_table,
        names=[table for table in CORE_TABLES if f"feedback_{table}" in VIEWS[name]],
    )
    return define_view(spark, name)
