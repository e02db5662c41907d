"""Conform feed records and staged rows to the review and customer schemas."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from feedloom.execution import union_all
from feedloom.functions.conversions import to_integer
from feedloom.functions.text import fold
from feedloom.operators.joins import lookup
from feedloom.schemas import (
    REQUIRED_COLUMNS,
    SOURCE_PRODUCTS,
    SOURCES,
    STAGING_TABLES,
    SURVEY,
    WEB,
)
from feedloom.sources.payloads import with_payload_values
from feedloom.sources.web_json import WEB_KEYS

REVIEW_FIELDS = (
    "customer_id",
    "product_id",
    "rating",
    "comments",
    "review_date",
    "source",
)

# Maps each source to the product id for its reviews, as a literal or a column expression.
ProductMapping = Mapping[str, int | Column]


def map_by_source(values: Mapping[str, object]) -> Column:
    """Map each row's ``source`` to its entry in ``values``."""
    return coalesce(
        *(when(col("source") == source, value) for source, value in values.items())
    )


def load_order() -> Column:
    """Return a sort key for the source load order: survey, web, external."""
    return map_by_source({source: rank for rank, source in enumerate(SOURCES)})


def conform_reviews(
    df: DataFrame, load_date: date, products: ProductMapping = SOURCE_PRODUCTS
) -> DataFrame:
    """Set ``product_id`` by source, and use the load date as ``review_date`` for non-survey rows."""
    review_date = col("review_date") if "review_date" in df.columns else lit(None)
    return df.withColumns(
        {
            "product_id": map_by_source(products).cast("bigint"),
            "review_date": when(col("source") == SURVEY, review_date).otherwise(
                lit(load_date)
            ),
        }
    )


def _staged(source: str, table: DataFrame, load_date: date) -> DataFrame:
    content = col("payload") if source == WEB else to_json(struct(*table.columns))
    df = table.withColumns({"source": lit(source), "content": content})
    if source == WEB:
        df = with_payload_values(df, WEB_KEYS).withColumns(
            {
                "customer_id": to_integer(trim("customer_id")),
                "rating": to_integer(trim("rating"), "int"),
            }
        )
    return conform_reviews(
        df.withColumn("rating", col("rating").cast("int")), load_date
    ).select(
        lit(STAGING_TABLES[source]).alias("origin"),
        col("id").alias("staged_id"),
        *REVIEW_FIELDS,
        "content",
    )


def build_staged_reviews(
    staging: Mapping[str, DataFrame], load_date: date
) -> DataFrame:
    """Union the staging tables into one DataFrame of unvalidated reviews.

    The result has ``REVIEW_FIELDS`` plus ``origin`` (the table name), ``staged_id`` and ``content``
    (the row as JSON). A payload's id and rating must be formatted as integers, so 4.0 becomes null.
    """
    return union_all(
        _staged(source, table, load_date) for source, table in staging.items()
    )


def filter_first_time_web_customers(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Keep staged web rows whose customer has no existing web review. The result is not deduplicated."""
    web_reviewers = (
        reviews.filter(fold("source") == WEB).select("customer_id").distinct()
    )
    return lookup(staged, web_reviewers, "customer_id", "left_anti", row_id="staged_id")


def split_staged_customers(temp_survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged survey rows into valid rows to merge and quarantine entries for those missing required fields."""
    required_columns = REQUIRED_COLUMNS["customers"]
    reason = concat_ws(
        "; ",
        *(when(col(column).isNull(), f"no {column}") for column in required_columns),
    )
    quarantined = temp_survey.filter(reason != "").select(
        lit(STAGING_TABLES[SURVEY]).alias("origin"),
        col("id").alias("origin_id"),
        lit("customers").alias("target"),
        reason.alias("reason"),
        to_json(struct(*temp_survey.columns)).alias("content"),
    )
    return (
        temp_survey.dropna(subset=required_columns).withColumnRenamed("id", "position"),
        quarantined,
    )
