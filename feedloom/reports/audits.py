"""Data-quality audits of the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    length,
    lit,
    when,
)

from feedloom.execution import repartition_if_small, union_all
from feedloom.functions.ratings import is_valid_rating, rating_label
from feedloom.operators.customers import with_first_email_holder
from feedloom.operators.duplicates import REVIEW_KEY, get_review_keys, with_review_key
from feedloom.operators.joins import flag_unknown_keys
from feedloom.schemas import MAX_LENGTHS, PRIMARY_KEYS, REQUIRED_COLUMNS


def _unpivot_metrics(*metric_dfs: DataFrame, name: str) -> DataFrame:
    """Unpivot single-row metric DataFrames into rows of ``name`` and ``value``."""
    return union_all(df.unpivot([], df.columns, name, "value") for df in metric_dfs)


def _count_table_rows(**tables: DataFrame) -> list[DataFrame]:
    return [df.agg(count("*").alias(name)) for name, df in tables.items()]


def _count_review_issues(reviews: DataFrame) -> DataFrame:
    return reviews.agg(
        count("*").alias("reviews"),
        count_if(~is_valid_rating(col("rating"))).alias("invalid_ratings"),
        count_if(col("review_date").isNull()).alias("null_dates"),
    )


def row_counts(
    reviews: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the rows in each core table."""
    counts = _count_table_rows(customers=customers, products=products, reviews=reviews)
    return _unpivot_metrics(*counts, name="table_name").withColumnRenamed(
        "value", "row_count"
    )


def invalid_ratings(reviews: DataFrame) -> DataFrame:
    """Count ratings outside the range 1 to 5. Null ratings are not counted as invalid."""
    return _count_review_issues(reviews).select("invalid_ratings")


def null_dates(reviews: DataFrame) -> DataFrame:
    """Count reviews with a null date."""
    return _count_review_issues(reviews).select("null_dates")


def orphaned_reviews(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Count reviews with no matching customer."""
    orphans = (
        reviews.groupBy("customer_id")
        .count()
        .join(customers, "customer_id", "left_anti")
    )
    return orphans.agg(coalesce(F.sum("count"), lit(0)).alias("orphaned_reviews"))


def duplicates_by_concat_key(reviews: DataFrame) -> DataFrame:
    """Count duplicates as total reviews minus distinct ``customer|source|comments`` keys, ignoring case and accents.

    A null source or comment makes the concatenated key null, so every such review counts as a duplicate.
    """
    # The customer id cannot contain the separator, so it does not need to be concatenated.
    concatenated = repartition_if_small(reviews, "review_id").withColumn(
        "text", concat("source", lit("|"), "comments")
    )
    has_text = col("text").isNotNull().alias("has_text")
    key_counts = (
        with_review_key(concatenated, texts=["text"])
        .groupBy(*REVIEW_KEY, has_text)
        .count()
    )
    return key_counts.agg(
        lit("Duplicate reviews").alias("check_name"),
        (coalesce(F.sum("count"), lit(0)) - count_if("has_text")).alias(
            "duplicates_found"
        ),
    )


def _count_duplicates(reviews: DataFrame, distinct_keys: DataFrame) -> DataFrame:
    total = F.sum("total_reviews")
    distinct = F.sum("distinct_reviews")
    return union_all(
        _count_table_rows(total_reviews=reviews, distinct_reviews=distinct_keys)
    ).agg(
        total.alias("total_reviews"),
        distinct.alias("distinct_reviews"),
        (total - distinct).alias("possible_duplicates"),
    )


def duplicates_by_tuple(reviews: DataFrame) -> DataFrame:
    """Return the review count, the distinct (customer, source, comment) count, and their difference.

    The comparison is null-safe and ignores case and accents.
    """
    return _count_duplicates(reviews, get_review_keys(reviews).distinct())


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per rating, including null and invalid ratings."""
    return reviews.groupBy("rating").count().orderBy("rating")


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Return the rating distribution with a label for each rating."""
    label = rating_label(col("rating")).alias("label")
    return rating_distribution(reviews).select("rating", label, "count")


def integrity_audit(
    reviews: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Report row counts, duplicates, orphans, invalid ratings and null dates, one check per row."""
    return _unpivot_metrics(
        *_count_table_rows(customers=customers, products=products),
        _count_review_issues(reviews),
        duplicates_by_concat_key(reviews).select("duplicates_found"),
        orphaned_reviews(reviews, customers),
        name="check_name",
    )


def load_summary(
    reviews: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    distinct_keys: DataFrame | None = None,
) -> DataFrame:
    """Return post-load table metrics as (section, metric, value) rows.

    Duplicates are counted only if ``distinct_keys``, the deduplicated output of ``get_review_keys``, is given.
    """
    integrity_checks = [orphaned_reviews(reviews, customers)]
    if distinct_keys is not None:
        integrity_checks.append(_count_duplicates(reviews, distinct_keys))
    rating = col("rating")
    labelled_rating = format_string(
        "%s (%s)", coalesce(rating.cast("string"), lit("None")), rating_label(rating)
    )
    sections = {
        "row_counts": row_counts(reviews, customers, products),
        "integrity": _unpivot_metrics(*integrity_checks, name="metric"),
        "ratings": reviews.groupBy(rating).count().select(labelled_rating, "count"),
    }
    return union_all(
        df.select(lit(section), "*").toDF("section", "metric", "value")
        for section, df in sections.items()
    )


def _find_violations(
    table: str, df: DataFrame, enriched_df: DataFrame, **rules: Column
) -> DataFrame:
    """Find rows that violate ``rules`` or the table's primary key, not-null and length constraints.

    ``enriched_df`` is ``df`` with the helper columns that the rules need.
    """
    key = col(PRIMARY_KEYS[table]).alias("row_id")
    rules |= {
        f"null_{column}": col(column).isNull() for column in REQUIRED_COLUMNS[table]
    }
    rules |= {
        f"{column}_too_long": length(column) > limit
        for column, limit in MAX_LENGTHS[table].items()
    }
    violations = array(
        *(when(condition, violation) for violation, condition in rules.items())
    )
    row_violations = enriched_df.select(
        key, explode(violations).alias("violation")
    ).dropna(subset="violation")
    duplicate_keys = (
        df.select(key).dropna().groupBy("row_id").count().filter(col("count") > 1)
    )
    key_violations = duplicate_keys.select(
        "row_id", lit("duplicate_primary_key").alias("violation")
    )
    return row_violations.unionByName(key_violations).select(
        lit(table).alias("table_name"), "row_id", "violation"
    )


def constraint_violations(
    reviews: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per stored record and violated constraint."""
    flagged = reviews
    for parent, entity in ((customers, "customer"), (products, "product")):
        key = f"{entity}_id"
        parent_ids = parent.select(key).distinct()
        flagged = flag_unknown_keys(
            flagged,
            parent_ids,
            key,
            f"unknown_{entity}",
            row_id="review_id",
            keys_like=reviews,
        )
    customer_violations = _find_violations(
        "customers",
        customers,
        with_first_email_holder(customers),
        duplicate_email=col("customer_id") > col("first_holder"),
    )
    review_violations = _find_violations(
        "reviews",
        reviews,
        flagged,
        rating_out_of_range=~is_valid_rating(col("rating")),
        unknown_customer=col("unknown_customer"),
        unknown_product=col("unknown_product"),
    )
    return union_all(
        [
            customer_violations,
            _find_violations("products", products, products),
            review_violations,
        ]
    )
