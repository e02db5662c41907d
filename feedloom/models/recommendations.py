"""Recommend the unreviewed products with the highest predicted rating for each customer.

A rating is predicted as mean + product effect + customer bias + the customer's affinity for the
product's category. All customers therefore share the same ranking within a category, so the exact top
``k`` can be found near the top of a few ranked lists, without a cross join of customers and products.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    to_json,
)

from feedloom.execution import materialize
from feedloom.functions.ratings import clamp
from feedloom.models.biases import damped_residual, fit_biases, aggregate_rating_pairs
from feedloom.operators.joins import lookup
from feedloom.operators.numbering import assign_ids

# Split a customer's rank range into chunks of this many products to limit partition skew.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted preference model. ``shelf`` is the product category encoded as a non-null join key.

    ``catalogue`` holds each product's ``shelf`` and ``effect``; ``customers`` holds each customer's ``bias``.
    ``tastes`` holds the affinity (``taste``) and reviewed product count (``seen``) per customer and category.
    """

    mean: float
    catalogue: DataFrame
    customers: DataFrame
    tastes: DataFrame


def fit_preferences(
    pairs: DataFrame, products: DataFrame, affinity_damping: float = 10
) -> PreferenceModel:
    """Fit effects and biases to ``aggregate_rating_pairs`` output, then category affinities to the residuals."""
    bias_model = fit_biases(pairs, iterations=2)
    catalogue = products.join(bias_model.products, "product_id", "left").select(
        "product_id",
        to_json(array("category")).alias("shelf"),
        coalesce("effect", lit(0.0)).alias("effect"),
    )
    catalogue = materialize(catalogue)
    enriched_pairs = lookup(pairs, catalogue, "product_id", row_id="customer_id")
    enriched_pairs = lookup(
        enriched_pairs,
        bias_model.customers,
        "customer_id",
        "left",
        row_id="product_id",
        keys_like=pairs,
    )
    expected = col("effect") + coalesce("bias", lit(0.0)) + bias_model.mean
    affinities = enriched_pairs.groupBy("customer_id", "shelf").agg(
        damped_residual(expected, affinity_damping).alias("taste"),
        count("*").alias("seen"),
    )
    return PreferenceModel(
        bias_model.mean, catalogue, bias_model.customers, materialize(affinities)
    )


def _join_ranked_products(
    customers: DataFrame,
    ranked_products: DataFrame,
    first_rank: Column,
    last_rank: Column,
) -> DataFrame:
    """Join each customer row to the products ranked ``first_rank`` through ``last_rank``, inclusive."""
    chunk_starts = sequence(first_rank, last_rank, lit(_CHUNK_SIZE))
    chunk_ranks = sequence("start", least("last", col("start") + _CHUNK_SIZE - 1))
    customer_ranks = (
        customers.filter(first_rank <= last_rank)
        .select(
            "customer_id",
            "taste",
            last_rank.alias("last"),
            explode(chunk_starts).alias("start"),
        )
        .repartition("customer_id", "start")
        .select("customer_id", "taste", explode(chunk_ranks).alias("place"))
    )
    return lookup(customer_ranks, ranked_products, "place", row_id="customer_id").drop(
        "place"
    )


def _generate_candidates(
    model: PreferenceModel, customers: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    """Return unreviewed candidate products that are guaranteed to include each customer's top ``k``."""
    ranked_products = assign_ids(
        model.catalogue, "place", ["shelf", desc("effect"), "product_id"]
    )
    category_bounds = ranked_products.groupBy("shelf").agg(
        F.min("place").alias("top"), F.max("place").alias("bottom")
    )
    first_rank = col("top")

    # In a category the customer has reviewed, the top k unreviewed products are within the first seen + k ranks.
    reviewed_categories = lookup(
        model.tastes, category_bounds, "shelf", row_id="customer_id"
    )
    category_candidates = _join_ranked_products(
        reviewed_categories,
        ranked_products,
        first_rank,
        least("bottom", first_rank + col("seen") + k - 1),
    )
    category_candidates = category_candidates.join(
        pairs, ["customer_id", "product_id"], "left_anti"
    )

    # Other categories share one global ranking of each category's top k; a reviewed category takes at most k ranks.
    top_products = lookup(
        ranked_products, category_bounds, "shelf", row_id="product_id"
    ).filter(col("place") < first_rank + k)
    top_products = assign_ids(
        top_products.select(*model.catalogue.columns),
        "place",
        [desc("effect"), "product_id"],
    )
    category_counts = customers.join(
        model.tastes.groupBy("customer_id").count(), "customer_id", "left"
    )
    search_depth = least((coalesce("count", lit(0)) + 1) * k, lit(top_products.count()))
    global_candidates = _join_ranked_products(
        category_counts.withColumn("taste", lit(0.0)),
        top_products,
        lit(1),
        search_depth,
    )
    return category_candidates.unionByName(
        global_candidates.join(model.tastes, ["customer_id", "shelf"], "left_anti")
    )


def recommend_products(
    reviews: DataFrame, customers: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each customer's top ``k`` unreviewed products by predicted rating.

    Cold-start customers (those without reviews) get the best-rated products overall.
    """
    pairs = aggregate_rating_pairs(reviews)
    customer_ids = customers.select("customer_id")
    model = fit_preferences(pairs, products)
    score = (col("effect") + col("taste")).alias("appeal")
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("appeal"), "product_id"
    )
    top_k = (
        _generate_candidates(model, customer_ids, pairs, k)
        .select("customer_id", "product_id", score)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
    )
    predicted_rating = clamp(col("appeal") + coalesce("bias", lit(0.0)) + model.mean)
    return (
        top_k.join(customer_ids, "customer_id", "left_semi")
        .join(model.customers, "customer_id", "left")
        .select(
            "customer_id",
            "position",
            "product_id",
            predicted_rating.alias("predicted_rating"),
        )
    )
