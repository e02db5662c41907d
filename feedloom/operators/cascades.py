"""Cascade deletes and key updates from customers and products to their reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from feedloom.execution import materialize
from feedloom.operators.joins import lookup


def _ids_to_delete(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Return existing IDs with a delete request, materialized so that broadcast decisions use their actual size."""
    requested_ids = (
        requests.filter(col("request_kind") == "delete").select(key).distinct()
    )
    return materialize(table.select(key).join(requested_ids, key, "left_semi"))


def delete_customers(
    customers: DataFrame, reviews: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the requested customers and their reviews, returning both updated tables."""
    deleted_ids = _ids_to_delete(customers, requests, "customer_id")
    return (
        customers.join(deleted_ids, "customer_id", "left_anti"),
        lookup(
            reviews, deleted_ids, "customer_id", "left_anti", row_id="review_id"
        ).select(*reviews.columns),
    )


def delete_products(
    products: DataFrame, reviews: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the requested products and set their reviews' ``product_id`` to null, returning both updated tables."""
    deleted_ids = _ids_to_delete(products, requests, "product_id")
    flagged_reviews = lookup(
        reviews,
        deleted_ids.withColumn("gone", lit(True)),
        "product_id",
        "left",
        row_id="review_id",
    )
    updated_reviews = flagged_reviews.withColumn(
        "product_id", when(col("gone").isNull(), col("product_id"))
    )
    return products.join(
        deleted_ids, "product_id", "left_anti"
    ), updated_reviews.select(*reviews.columns)


def rekey(
    parent: DataFrame, reviews: DataFrame, id_mapping: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Replace each ``old_id`` in ``id_mapping`` with its ``new_id`` in the parent table and the reviews.

    Parent rows keep their original ID in ``previous_id``.
    """
    key_updates = id_mapping.select(col("old_id").alias(key), "new_id")
    new_key = coalesce("new_id", key)
    rekeyed_parent = parent.join(key_updates, key, "left").withColumns(
        {"previous_id": col(key), key: new_key}
    )
    rekeyed_reviews = lookup(
        reviews, key_updates, key, "left", row_id="review_id"
    ).withColumn(key, new_key)
    return rekeyed_parent.drop("new_id"), rekeyed_reviews.select(*reviews.columns)
