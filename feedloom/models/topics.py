"""Discover topics in low-rated comments with a mixture-of-unigrams model.

The model is fitted by expectation maximization (EM) using joins and aggregations. Each iteration uses
all low-rated reviews and all words except stop words. The model is a table with one row per word, so
it scales with the vocabulary. Words are weighted by their association with low ratings, so that
topics form around complaints rather than product names or filler words.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    transform,
    zip_with,
)

from feedloom.execution import materialize, repartition_if_small, union_all
from feedloom.functions.ratings import NEGATIVE_UP_TO
from feedloom.functions.text import words
from feedloom.operators.joins import LookupJoiner, lookup

_MIN_WORD_LENGTH = 3
_MIN_LOG_LIFT = 0.02
_SMOOTHING = 0.05

# Number of top words clustered to initialize EM. This does not limit the vocabulary.
_SEED_WORDS = 200


def _explode_words(reviews: DataFrame) -> DataFrame:
    """Return one row per review and distinct ``word``, excluding English stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    word = explode(array_distinct(words("comments", _MIN_WORD_LENGTH)))
    review_words = repartition_if_small(
        reviews.select("review_id", "rating", "comments"), "review_id"
    ).withColumn("word", word)
    return review_words.filter(~col("word").isin(stop_words)).drop("comments")


def _build_vocabulary(reviews: DataFrame) -> DataFrame:
    """Return each ``word`` in low-rated reviews with its document frequency there (``uses``) and log lift (``emphasis``)."""
    is_low_rated = col("rating") <= NEGATIVE_UP_TO
    low_rated_count, other_count = reviews.agg(
        count_if(is_low_rated), count_if(~is_low_rated)
    ).first()
    lift = (
        count_if(is_low_rated)
        / (low_rated_count + 1)
        * (other_count + 1)
        / (count_if(~is_low_rated) + 1)
    )
    log_lift = greatest(log(lift), lit(_MIN_LOG_LIFT))
    word_stats = (
        _explode_words(reviews)
        .groupBy("word")
        .agg(count_if(is_low_rated).alias("uses"), log_lift.alias("emphasis"))
    )
    return materialize(word_stats.filter(col("uses") > 0))


def _cluster_words(cooccurrence: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return a cluster index per word, using average-linkage agglomerative clustering on cosine similarity."""
    norms = np.sqrt(cooccurrence.diagonal())
    similarity = cooccurrence / np.outer(norms, norms)
    membership = np.eye(len(cooccurrence))
    while len(membership) > num_clusters:
        sizes = membership.sum(axis=1)
        linkage = membership @ similarity @ membership.T / np.outer(sizes, sizes)
        np.fill_diagonal(linkage, -1)
        target, source = np.unravel_index(linkage.argmax(), linkage.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.argmax(axis=0)


def _seed_counts(
    occurrences: DataFrame, vocabulary: DataFrame, num_topics: int
) -> DataFrame | None:
    """Return initial ``counts`` that assign each seed word to a single topic, or None if there are no words."""
    top_words = (
        vocabulary.orderBy(desc(col("uses") * col("emphasis")), "word")
        .limit(_SEED_WORDS)
        .collect()
    )
    seed_words = [row.word for row in top_words if row.emphasis > _MIN_LOG_LIFT] or [
        row.word for row in top_words
    ]
    if not seed_words:
        return None
    word_index = array_position(lit(seed_words), col("word")) - 1
    reviews = (
        occurrences.filter(word_index >= 0)
        .groupBy("review_id")
        .agg(collect_list(word_index).alias("places"))
    )
    pairs = reviews.withColumn("left", explode("places")).withColumn(
        "right", explode("places")
    )
    left, right, counts = (
        column.to_numpy()
        for column in pairs.groupBy("left", "right").count().toArrow().columns
    )
    cooccurrence = np.zeros((len(seed_words), len(seed_words)))
    cooccurrence[left, right] = counts
    initial_counts = (
        np.eye(min(num_topics, len(seed_words)))[
            _cluster_words(cooccurrence, num_topics)
        ]
        * cooccurrence.diagonal()[:, None]
    )
    return materialize(
        occurrences.sparkSession.createDataFrame(
            pa.table({"word": seed_words, "counts": initial_counts.tolist()})
        )
    )


def _sum_as_array(values: list[Column]) -> Column:
    return array(*map(F.sum, values))


def _compute_topic_memberships(
    word_joiner: LookupJoiner, counts: DataFrame, num_topics: int
) -> DataFrame:
    """Run the E-step: return each review's ``words`` and posterior topic probabilities (``shares``)."""
    topic_counts = [col("counts")[topic] for topic in range(num_topics)]
    topic_totals, vocabulary_size = counts.agg(
        _sum_as_array(topic_counts), F.count("*")
    ).first()
    log_likelihoods = [
        coalesce(
            col("emphasis")
            * log((count + _SMOOTHING) / (total + _SMOOTHING * vocabulary_size)),
            lit(0.0),
        )
        for count, total in zip(topic_counts, topic_totals)
    ]
    return (
        word_joiner.join(counts, "left")
        .groupBy("review_id")
        .agg(
            collect_list("word").alias("words"),
            _sum_as_array(log_likelihoods).alias("logs"),
        )
        .withColumn("best", array_max("logs"))
        .withColumn(
            "odds",
            zip_with(
                "logs",
                lit(topic_totals),
                lambda log_likelihood, prior: prior * exp(log_likelihood - col("best")),
            ),
        )
        .withColumn("all_odds", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .select(
            "review_id",
            "words",
            transform("odds", lambda x: x / col("all_odds")).alias("shares"),
        )
    )


def _build_topic_names(
    counts: DataFrame, vocabulary: DataFrame, num_topics: int, words_per_topic: int
) -> list[str]:
    word_stats = materialize(counts.join(vocabulary, "word"))
    topic_rankings = (
        word_stats.select(
            lit(topic).alias("topic"), -col("counts")[topic] * col("emphasis"), "word"
        )
        .orderBy(2, 3)
        .limit(words_per_topic)
        for topic in range(num_topics)
    )
    top_words = sorted(
        union_all(df.toDF("topic", "rank", "word") for df in topic_rankings).collect()
    )
    return [
        ", ".join(row.word for row in top_words if row.topic == topic)
        for topic in range(num_topics)
    ]


def complaint_topics(
    reviews: DataFrame,
    num_topics: int = 10,
    words_per_topic: int = 5,
    iterations: int = 4,
) -> DataFrame:
    """Assign each low-rated review to its most probable topic.

    ``theme`` lists the topic's top words, and ``weight`` is the probability that the review belongs
    to it. The topic is null only if no word of at least three letters remains after stop word removal.
    """
    low_rated_reviews = reviews.filter(col("rating") <= NEGATIVE_UP_TO)
    vocabulary = _build_vocabulary(reviews)
    weighted_words = lookup(
        _explode_words(low_rated_reviews), vocabulary, "word", row_id="review_id"
    )
    occurrences = materialize(weighted_words.select("review_id", "word", "emphasis"))
    counts = _seed_counts(occurrences, vocabulary, num_topics)
    if counts is None:
        column_types = {"topic_id": "int", "theme": "string", "weight": "double"}
        return low_rated_reviews.select(
            "review_id",
            *(lit(None).cast(dtype).alias(name) for name, dtype in column_types.items())
        )

    num_topics, word_joiner = len(counts.first()["counts"]), LookupJoiner(
        occurrences, "word", row_id="review_id"
    )
    for _ in range(iterations):
        word_memberships = _compute_topic_memberships(
            word_joiner, counts, num_topics
        ).select(explode("words").alias("word"), "shares")
        posteriors = [col("shares")[topic] for topic in range(num_topics)]
        counts = materialize(
            word_memberships.groupBy("word").agg(
                _sum_as_array(posteriors).alias("counts")
            )
        )

    topic_id = array_position("shares", array_max("shares")).cast("int")
    topic_name = element_at(
        lit(_build_topic_names(counts, vocabulary, num_topics, words_per_topic)),
        topic_id,
    )
    assignments = _compute_topic_memberships(word_joiner, counts, num_topics).select(
        "review_id",
        topic_id.alias("topic_id"),
        topic_name.alias("theme"),
        array_max("shares").alias("weight"),
    )
    return low_rated_reviews.select("review_id").join(assignments, "review_id", "left")
