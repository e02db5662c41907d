"""Classify comment sentiment with naive Bayes over unigrams and bigrams, using ratings as labels.

Training is one aggregation, scoring uses broadcast joins, and the model is an ordinary table. Feature
hashing maps terms to a fixed number of buckets, which bounds that table regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    try_divide,
    when,
)

from feedloom.execution import materialize, repartition_if_small
from feedloom.functions.ratings import is_valid_rating, sentiment
from feedloom.functions.text import fold, null_to_empty, words
from feedloom.sources.store import Change, Snapshot

LABELS = ("Positive", "Neutral", "Negative")
TERM_WEIGHTS = "term_weights"

_TERM_KINDS = ("word", "pair")
# Sentinel term that occurs exactly once per comment, so its weights encode the class priors.
_PRIOR_TERM = -1
# Store weights as fixed-point integers so that sums do not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000


def label(rating: Column) -> Column:
    """Return the sentiment label for a valid rating, otherwise null, which excludes the row from training."""
    return when(is_valid_rating(rating), sentiment(rating))


def _explode_terms(reviews: DataFrame, num_buckets: int) -> DataFrame:
    """Explode ``comments`` into a row per token, with its hashed unigram (``word``) and bigram (``pair``)."""
    passthrough_columns = reviews.drop("comments").columns
    position, token = col("place"), col("token")
    # The prepended null represents the prior term and acts as the start token of the first bigram.
    tokens = array_prepend(words(fold(null_to_empty("comments"))), lit(None))
    unigram = when(position == 0, _PRIOR_TERM).otherwise(
        pmod(F.hash(token), num_buckets)
    )
    bigram = pmod(F.hash(token, lit(" "), get("tokens", position + 1)), num_buckets)
    return (
        repartition_if_small(reviews, "review_id")
        .select(*passthrough_columns, tokens.alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .select(*passthrough_columns, unigram.alias("word"), bigram.alias("pair"))
    )


def train_sentiment_model(
    model: Change,
    reviews: DataFrame,
    smoothing: float = 1.0,
    num_buckets: int = 1 << 18,
) -> None:
    """Train on the comments of reviews with a valid rating and save the term weights.

    The weights are broadcast for scoring, at 28 bytes for each of the ``num_buckets`` hash buckets.
    """
    model.marks["term_buckets"] = num_buckets
    labelled_reviews = reviews.select(
        "review_id", "comments", label(col("rating")).alias("label")
    ).dropna()
    one_hot_encoded = labelled_reviews.withColumns(
        {name: col("label") == name for name in LABELS}
    )
    term_counts = materialize(
        _explode_terms(one_hot_encoded, num_buckets)
        .select(explode(array(*_TERM_KINDS)).alias("term"), *LABELS)
        .groupBy("term")
        .agg(*(count_if(name).alias(name) for name in LABELS))
    )
    is_prior = col("term") == _PRIOR_TERM
    label_totals = (
        term_counts.filter(~is_prior)
        .agg(*(F.sum(col(name) + smoothing) for name in LABELS))
        .first()
    )
    likelihoods = {
        name: (col(name) + smoothing) / when(is_prior, 1.0).otherwise(total)
        for name, total in zip(LABELS, label_totals)
    }
    weights = {
        name: (log(likelihood) * _WEIGHT_SCALE).cast("bigint")
        for name, likelihood in likelihoods.items()
    }
    model.replace(TERM_WEIGHTS, term_counts.withColumns(weights))


def with_label_scores(model: Snapshot, reviews: DataFrame) -> DataFrame:
    """Replace ``comments`` with its token count (``tokens``) and a log-likelihood column for each label."""
    terms = _explode_terms(reviews, model.marks["term_buckets"])
    for kind in _TERM_KINDS:
        weights = model.read(TERM_WEIGHTS).toDF(
            kind, *(f"{kind}_{name}" for name in LABELS)
        )
        terms = terms.join(broadcast(weights), kind, "left").fillna(
            0, weights.columns[1:]
        )
    scores = {
        name: F.sum(col(f"word_{name}") + col(f"pair_{name}")) / _WEIGHT_SCALE
        for name in LABELS
    }
    return terms.groupBy(*reviews.drop("comments").columns).agg(
        count("*").alias("tokens"),
        *(score.alias(name) for name, score in scores.items()),
    )


def predict_sentiment(model: Snapshot, reviews: DataFrame) -> DataFrame:
    """Replace ``comments`` with a ``predicted`` sentiment label based only on the comment text."""
    max_score = greatest(*LABELS)
    predicted_label = coalesce(*(when(col(name) == max_score, name) for name in LABELS))
    return (
        with_label_scores(model, reviews)
        .withColumn("predicted", predicted_label)
        .drop("tokens", *LABELS)
    )


def compute_sentiment_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of ``predicted`` against ``label``, along with the majority-class baseline."""
    row_count = count("*")
    majority_count = greatest(*(count_if(col("label") == name) for name in LABELS))
    return predictions.agg(
        row_count.alias("test_rows"),
        try_divide(count_if(col("predicted") == col("label")), row_count).alias(
            "accuracy"
        ),
        try_divide(majority_count, row_count).alias("commonest_label_share"),
    )
