"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries sketch identifies the frequent digests (heavy hitters). Their exact counts and best
priorities are then computed and broadcast, so their duplicates are resolved map-side. Only the other
digests are shuffled, and the sketch guarantees that none of these exceeds ``4 / counters`` of the rows.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
Each group keeps the text with the most code points, then the smallest ``doc_id``, nulls last. If rows
tie on both, exactly one is kept. Empty input produces an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    first,
    inline,
    length,
    lit,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unbase64,
    unhex,
)

from feedloom.execution import evaluate_once
from feedloom.functions.text import null_to_empty
from feedloom.llm.corpus import ASCII_WHITESPACE, wrap_in_struct, checkpoint_to_parquet

DEFAULT_COUNTERS = 10_000

# Per-task sketches are first merged into this many groups, so that no single task reads them all.
_MERGE_GROUPS = 256


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    stripped = reduce(
        lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, null_to_empty(text)
    )
    return unhex(sha2(stripped, 256))


def _dedup_priority() -> Column:
    """Return the sort key for ranking duplicates; the row with the smallest key is kept."""
    return struct(
        (-length(null_to_empty("text"))).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        docs.select(
            text_digest("text").alias("digest"), _dedup_priority().alias("claim")
        )
    )


def find_frequent_digests(fingerprints: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` digests, including all that occur in over ``4 / counters`` of the rows.

    Spark's top-k sketch is the mergeable Misra-Gries summary of Anderson et al., "A high-performance
    algorithm for identifying frequent items in data streams", 2017.
    """
    sketch_size = lit(counters)
    partial_sketches = fingerprints.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", base64("digest"), sketch_size).alias(
            "summary"
        )
    )
    # Without a grouping key, an empty partition would contribute an empty sketch that cannot be merged.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("summary"), sketch_size).alias(
            "summary"
        )
    )
    top_items = merged_sketch.select(
        inline(call_function("approx_top_k_estimate", col("summary"), sketch_size))
    )
    return top_items.select(unbase64("item").alias("digest"))


def _aggregate_heavy_hitters(fingerprints: DataFrame, counters: int) -> DataFrame:
    """Compute the exact count and best priority of each frequent digest, in at most ``counters`` rows."""
    frequent_digests = broadcast(find_frequent_digests(fingerprints, counters))
    return checkpoint_to_parquet(
        fingerprints.join(frequent_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("heavy_size"), F.min("claim").alias("heavy_winner"))
        .filter(col("heavy_size") > 1)
    )


def _is_heavy_hitter_duplicate() -> Column:
    return coalesce(col("claim") > col("heavy_winner"), lit(False))


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row of ``docs``.

    The texts are read once and never shuffled.
    """
    fingerprints = _compute_fingerprints(docs)
    joined = fingerprints.join(
        broadcast(_aggregate_heavy_hitters(fingerprints, counters)), "digest", "left"
    )

    def select_output(
        df: DataFrame, best_priority: Column, group_size: Column, is_kept: Column
    ) -> DataFrame:
        columns = {
            "keep_id": best_priority["doc_id"],
            "group_size": group_size,
            "kept": is_kept,
        }
        return df.withColumns(columns).select("claim.doc_id", *columns, "digest")

    priority_window = Window.partitionBy("digest").orderBy("claim")
    group_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    heavy_hitter_duplicates = select_output(
        joined.filter(_is_heavy_hitter_duplicate()),
        col("heavy_winner"),
        col("heavy_size"),
        lit(False),
    )
    shuffled = select_output(
        joined.filter(~_is_heavy_hitter_duplicate()),
        first("claim").over(group_window),
        coalesce("heavy_size", count("*").over(group_window)),
        row_number().over(priority_window) == 1,
    )
    return heavy_hitter_duplicates.unionByName(shuffled)


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Remove exact duplicates from ``docs``, preserving all columns."""
    heavy_hitters = broadcast(
        _aggregate_heavy_hitters(_compute_fingerprints(docs), counters)
    )
    return (
        wrap_in_struct(
            docs, digest=evaluate_once(text_digest("text")), claim=_dedup_priority()
        )
        .join(heavy_hitters, "digest", "left")
        .filter(~_is_heavy_hitter_duplicate())
        .withColumn(
            "place", row_number().over(Window.partitionBy("digest").orderBy("claim"))
        )
        .filter(col("place") == 1)
        .select("row.*")
    )
