"""Detect and remove duplicate reviews.

Two reviews are duplicates if customer, source and comment match, ignoring case and accents.
Rating, product and date are not compared. Deduplication always uses an aggregate: partial
aggregation before the shuffle avoids skew when a comment is posted millions of times.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from feedloom.execution import (
    estimate_size_bytes,
    fits_broadcast,
    repartition_if_small,
    union_all,
)
from feedloom.functions.text import fingerprint, fold, null_to_empty, strip
from feedloom.operators.joins import lookup

# The hash comes first so sorts rarely need to compare the other columns, even within one customer.
REVIEW_KEY = ("text_hash", "text_check", "customer_id")


def with_review_key(
    reviews_df: DataFrame, texts: Sequence[str] = ("source", "comments")
) -> DataFrame:
    """Add the ``REVIEW_KEY`` hash columns by fingerprinting the normalised ``texts`` columns."""
    normalised_cols = {f"{column}_folded": fold(column) for column in texts}
    hashes = fingerprint(*map(col, normalised_cols))
    return (
        reviews_df.withColumns(normalised_cols)
        .withColumns(dict(zip(REVIEW_KEY, hashes)))
        .drop(*normalised_cols)
    )


def get_review_keys(
    reviews_df: DataFrame, sources: Collection[str] | None = None
) -> DataFrame:
    """Return the deduplication key of each review, optionally filtered to ``sources``."""
    filtered_df = (
        reviews_df
        if sources is None
        else reviews_df.filter(fold("source").isin(*sources))
    )
    return with_review_key(repartition_if_small(filtered_df, "review_id")).select(
        *REVIEW_KEY
    )


def _prefilter_stored_keys(stored_keys_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored keys to compare against a batch.

    If the batch is much smaller than the stored data and small enough to broadcast, a semi join on
    its key hashes filters the stored keys during the scan, so only the matches are shuffled.
    """
    batch_df = batch_df.select("customer_id", "source", "comments")
    if not fits_broadcast(batch_df) or estimate_size_bytes(
        stored_keys_df
    ) < 10 * estimate_size_bytes(batch_df):
        return stored_keys_df
    key_hash = xxhash64("text_hash", col("customer_id").cast("bigint"))
    batch_hashes_df = (
        with_review_key(batch_df).select(key_hash.alias("key_hash")).distinct()
    )
    return stored_keys_df.join(
        broadcast(batch_hashes_df), key_hash == col("key_hash"), "left_semi"
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` must uniquely order the rows within each key."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    earliest = F.min(struct(*order_by, *other_cols)).alias("earliest")
    return df.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")


def dedupe_reviews(
    batch_df: DataFrame,
    stored_keys_df: DataFrame,
    order_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``batch_df`` against stored reviews and earlier rows in the batch.

    ``stored_keys_df`` comes from ``get_review_keys``. Source and comment comparisons are null-safe.
    ``keys_like`` is an optional, cheaper-to-scan DataFrame used to prefilter the stored keys. It
    must contain every review in the batch.
    """
    existing_keys_df = _prefilter_stored_keys(
        stored_keys_df, batch_df if keys_like is None else keys_like
    )
    deduped_df = keep_first_per_key(with_review_key(batch_df), REVIEW_KEY, order_by)
    new_df = deduped_df.join(
        existing_keys_df.select(*REVIEW_KEY).distinct(), list(REVIEW_KEY), "left_anti"
    )
    return new_df.select(*batch_df.columns)


def classify_staged(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Classify each staged review as ``new``, already ``stored`` or a ``repeat`` within its batch.

    ``duplicate_of`` is the lowest matching ``review_id`` or ``staged_id``. Staged comments are
    stripped in the same way as during a load. Rows with a null ``customer_id`` are excluded.
    """
    candidates_df = staged_df.filter(col("customer_id").isNotNull())
    candidates_df = candidates_df.withColumn(
        "comments", null_to_empty(strip("comments"))
    )
    staged_keys_df = with_review_key(candidates_df).select(
        *REVIEW_KEY, "source", "staged_id"
    )
    stored_keys_df = _prefilter_stored_keys(
        with_review_key(stored_df), candidates_df
    ).select(*REVIEW_KEY, "review_id")
    duplicate_groups_df = (
        union_all([staged_keys_df, stored_keys_df])
        .groupBy(*REVIEW_KEY)
        .agg(
            F.min("review_id").alias("first_stored"),
            F.min("staged_id").alias("first_staged"),
            count("*").alias("copies"),
        )
        .filter(col("first_staged").isNotNull() & (col("copies") > 1))
    )
    is_stored = col("first_stored").isNotNull()
    is_batch_duplicate = col("first_staged") < col("staged_id")
    return lookup(
        staged_keys_df, duplicate_groups_df, REVIEW_KEY, "left", row_id="staged_id"
    ).select(
        "source",
        "staged_id",
        when(is_stored, "stored")
        .when(is_batch_duplicate, "repeat")
        .otherwise("new")
        .alias("outcome"),
        coalesce("first_stored", when(is_batch_duplicate, col("first_staged"))).alias(
            "duplicate_of"
        ),
    )


def remove_duplicate_reviews(
    reviews_df: DataFrame, keep_incomplete: bool = False
) -> DataFrame:
    """Deduplicate reviews, keeping the lowest ``review_id`` in each group.

    Nulls compare as equal, as in the duplicate reports. With ``keep_incomplete``, reviews with a
    null source or comment are never treated as duplicates, matching the import behaviour.
    """
    is_exempt = lit(keep_incomplete) & (
        col("source").isNull() | col("comments").isNull()
    )
    keyed_df = with_review_key(reviews_df).withColumn(
        "alone", when(is_exempt, col("review_id"))
    )
    return keep_first_per_key(keyed_df, [*REVIEW_KEY, "alone"], ["review_id"]).select(
        *reviews_df.columns
    )
