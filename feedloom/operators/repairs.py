"""Compute the repairs needed for rows in the core tables to satisfy the declared constraints.

Each function returns one row per input row: its values ``before`` and ``after`` the repair, the
``outcome``, and a ``reason`` if it must be quarantined. Nulls and duplicate reviews are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, substring, when

from feedloom.functions.ratings import clamp
from feedloom.operators.customers import with_first_email_holder
from feedloom.operators.joins import flag_unknown_keys, lookup
from feedloom.schemas import MAX_LENGTHS

KEPT = "kept"
CHANGED = "changed"
MERGED = "merged"
QUARANTINED = "quarantined"


def _build_repair_outcomes(
    table_name: str,
    df: DataFrame,
    columns: list[str],
    quarantine_reason: Column,
    is_merged: Column,
    **repair_exprs: Column
) -> DataFrame:
    repair_exprs |= {
        column: substring(column, 1, max_length)
        for column, max_length in MAX_LENGTHS[table_name].items()
    }
    before = struct(*columns)
    after = struct(
        *(repair_exprs.get(column, col(column)).alias(column) for column in columns)
    )
    outcome = (
        when(quarantine_reason.isNotNull(), QUARANTINED)
        .when(is_merged, MERGED)
        .when(before == after, KEPT)
    )
    return df.select(
        before.alias("before"),
        when(quarantine_reason.isNull(), after).otherwise(before).alias("after"),
        outcome.otherwise(CHANGED).alias("outcome"),
        quarantine_reason.cast("string").alias("reason"),
    )


def repair_customers(customers: DataFrame) -> DataFrame:
    """Quarantine customers with overlong emails, which are unusable if truncated, and truncate other overlong strings.

    Remaining customers that share an email are merged into the one with the lowest id.
    """
    email_too_long = coalesce(
        length("email") > MAX_LENGTHS["customers"]["email"], lit(False)
    )
    valid_customers = with_first_email_holder(customers.filter(~email_too_long))
    all_customers = valid_customers.unionByName(
        customers.filter(email_too_long), allowMissingColumns=True
    )
    canonical_id = coalesce("first_holder", "customer_id")
    quarantine_reason = when(email_too_long, "email too long")
    is_merged = canonical_id != col("customer_id")
    return _build_repair_outcomes(
        "customers",
        all_customers,
        customers.columns,
        quarantine_reason,
        is_merged,
        customer_id=canonical_id,
    )


def repair_products(products: DataFrame) -> DataFrame:
    """Truncate strings that exceed their maximum length."""
    return _build_repair_outcomes(
        "products", products, products.columns, lit(None), lit(False)
    )


def repair_reviews(
    reviews: DataFrame, repaired_customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Remap merged customer ids, null out unknown product ids, clamp ratings and truncate overlong sources.

    Reviews that reference an unknown or quarantined customer are quarantined.
    """
    customer_outcomes = repaired_customers.selectExpr(
        "before.customer_id", "after.customer_id AS survivor", "outcome AS fate"
    )
    enriched = flag_unknown_keys(
        reviews, products, "product_id", "unknown_product", row_id="review_id"
    )
    enriched = lookup(
        enriched,
        customer_outcomes,
        "customer_id",
        "left",
        row_id="review_id",
        keys_like=reviews,
    )
    customer_outcome = col("fate")
    return _build_repair_outcomes(
        "reviews",
        enriched,
        reviews.columns,
        when(customer_outcome.isNull(), "unknown customer").when(
            customer_outcome == QUARANTINED, "quarantined customer"
        ),
        lit(False),
        customer_id=col("survivor"),
        product_id=when(~col("unknown_product"), col("product_id")),
        rating=clamp(col("rating")).cast("tinyint"),
    )
