"""Estimate each keyword's effect on the rating, controlling for the other keywords."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from feedloom.execution import repartition_if_small
from feedloom.functions.keywords import (
    COMPLAINT_KEYWORDS,
    POSITIVE_KEYWORDS,
    TOPIC_KEYWORDS,
    mentions,
)
from feedloom.functions.ratings import is_valid_rating

DEFAULT_KEYWORDS = (*COMPLAINT_KEYWORDS, *TOPIC_KEYWORDS, *POSITIVE_KEYWORDS)

# The driver collects one row per observed keyword combination, so at most 2**20 (about a million).
_MAX_KEYWORDS = 20


def fit_keyword_effects(
    reviews: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Return a row per ``keyword`` with its ``mentions``, its rating ``effect`` and the shared ``baseline``.

    Fits an exact ridge regression on valid ratings, with ``l2_penalty`` applied to the effects.
    Reviews that mention the same keywords have identical features, so one aggregation reduces the
    table to a count and a sum per combination. The result is empty if there are no valid ratings.
    """
    if not 0 < len(keywords) <= _MAX_KEYWORDS:
        raise ValueError(f"Give 1 to {_MAX_KEYWORDS} keywords")
    rated_reviews = repartition_if_small(
        reviews.filter(is_valid_rating(col("rating"))).select(
            "review_id", "rating", "comments"
        ),
        "review_id",
    )
    keyword_bits = (
        when(mentions(col("lowered"), keyword), 1 << index).otherwise(0)
        for index, keyword in enumerate(keywords)
    )
    totals = (
        rated_reviews.withColumn("lowered", lower("comments"))
        .groupBy(sum(keyword_bits))
        .agg(count("*"), F.sum("rating"))
    )
    bitmasks, counts, rating_sums = (
        column.to_numpy() for column in totals.toArrow().columns
    )

    indicators = bitmasks[:, None] >> np.arange(len(keywords)) & 1
    design_matrix = np.column_stack([np.ones(len(counts)), indicators])
    normal_matrix = design_matrix.T @ (design_matrix * counts[:, None]) + np.diag(
        [0, *[l2_penalty] * len(keywords)]
    )
    baseline, *effects = (
        np.linalg.solve(normal_matrix, design_matrix.T @ rating_sums)
        if len(counts)
        else [None]
    )
    columns = ("keyword", "mentions", "effect")
    rows = [
        dict(zip(columns, row), baseline=baseline)
        for row in zip(keywords, counts @ indicators, effects)
    ]
    schema = pa.schema(
        zip(
            (*columns, "baseline"),
            (pa.string(), pa.int64(), pa.float64(), pa.float64()),
        )
    )
    return reviews.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
