"""Model a rating as global mean + product effect + customer bias.

Effects and biases are fitted alternately and regularized towards zero to avoid overfitting small samples
(the baseline predictor of Koren, "Factorization meets the neighborhood", 2008).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedloom.execution import materialize
from feedloom.functions.ratings import is_valid_rating
from feedloom.operators.joins import CachedLookupJoiner
from feedloom.operators.totals import aggregate_ratings

ITERATIONS = 10
DAMPING = 5

# Iterations between checkpoints of the effects, so that losing an executor does not recompute the full lineage.
_CHECKPOINT_INTERVAL = 3
_PAIR_KEYS = ("customer_id", "product_id")


@dataclass(frozen=True)
class BiasModel:
    """A fitted baseline model: each product's ``effect`` and the customer ``bias`` values used to fit it."""

    mean: float
    products: DataFrame
    customers: DataFrame


def aggregate_rating_pairs(reviews: DataFrame) -> DataFrame:
    """Return the count and sum of valid ratings for each reviewed (customer, product) pair.

    The reviews are scanned once; all fitting uses the much narrower pairs. These are materialized
    sorted, so that partial aggregation does most of each later per-customer sum before the shuffle.
    """
    valid_rating = when(is_valid_rating(col("rating")), col("rating"))
    cleaned_reviews = reviews.dropna(subset="product_id").withColumn(
        "rating", valid_rating
    )
    return materialize(
        aggregate_ratings(cleaned_reviews, *_PAIR_KEYS)
        .select(*_PAIR_KEYS, "rated", "rating_sum")
        .orderBy(*_PAIR_KEYS)
    )


def damped_residual(expected: Column, damping: float) -> Column:
    """Return a group's mean residual from ``expected``, shrunk towards zero by a pseudocount of ``damping``."""
    return F.sum(col("rating_sum") - col("rated") * expected) / (
        F.sum("rated") + damping
    )


def fit_biases(
    pairs: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> BiasModel:
    """Fit product effects and customer biases to the output of ``aggregate_rating_pairs``."""
    pairs = pairs.filter(col("rated") > 0)
    mean = pairs.agg(coalesce(F.sum("rating_sum") / F.sum("rated"), lit(0.0))).first()[
        0
    ]

    def fit_product_effects(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            damped_residual(col("bias") + mean, damping).alias("effect")
        )

    def fit_customer_biases(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            damped_residual(col("effect") + mean, damping).alias("bias")
        )

    with (
        CachedLookupJoiner(pairs, "product_id", row_id="customer_id") as product_joiner,
        CachedLookupJoiner(
            pairs, "customer_id", row_id="product_id"
        ) as customer_joiner,
    ):
        # Always materialize the first results: their sizes determine the join strategy for later iterations.
        effects = initial_effects = materialize(
            fit_product_effects(pairs.withColumn("bias", lit(0.0)))
        )
        biases = initial_biases = materialize(
            fit_customer_biases(product_joiner.join(effects))
        )
        for remaining_iterations in reversed(range(iterations - 1)):
            effects = fit_product_effects(
                customer_joiner.join(biases, sized_like=initial_biases)
            )
            if remaining_iterations % _CHECKPOINT_INTERVAL == 0:
                effects = materialize(effects)
            if remaining_iterations:
                biases = fit_customer_biases(
                    product_joiner.join(effects, sized_like=initial_effects)
                )
    return BiasModel(mean, effects, biases)


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for customer bias and sample size."""
    pairs = aggregate_rating_pairs(reviews.filter(is_valid_rating(col("rating"))))
    model = fit_biases(pairs, iterations, damping)
    product_stats = pairs.groupBy("product_id").agg(
        F.sum("rated").alias("rated_reviews"),
        (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
    )
    adjusted_ratings = model.products.select(
        "product_id", (col("effect") + model.mean).alias("adjusted_rating")
    )
    return product_stats.join(adjusted_ratings, "product_id")
