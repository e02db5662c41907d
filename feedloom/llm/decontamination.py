"""Find documents that contain benchmark items, using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the item is quoted
in full, so their MinHash signatures would rarely match. Containment is estimated instead: an item's
sketch is its k smallest shingle hashes, and the fraction of these found in a document estimates the
fraction of the item it contains, regardless of document length (Broder, "On the resemblance and
containment of documents", 1997).

Items are bucketed by size, and each bucket uses the smallest sketch that avoids false negatives: a
few more hashes than its largest item can have unmatched while still meeting the threshold. Candidates
are then verified against the actual shingles.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation. A text
shorter than the shingle size forms a single shingle, so such an item only matches a document with
exactly those words. Null texts and texts without words match nothing. Items are deduplicated by text,
keeping the smallest ID. Rows with the same ``doc_id`` and text, including nulls, get the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    xxhash64,
)

from feedloom.execution import evaluate_once
from feedloom.llm.corpus import (
    broadcast_keys,
    document_key,
    join_null_safe,
    checkpoint_to_parquet,
    saved,
    anti_join,
)

# Ratio between the upper bounds of consecutive size buckets.
_PARTITION_GROWTH = 1.25

# Minimum number of sketch hashes a candidate must match, unless the item is too short.
_MIN_SKETCH_MATCHES = 3

# Shingles shared by more than this many items are template boilerplate and rank last for a sketch.
_TEMPLATE_ITEMS = 8

# Benchmark shingle tables are broadcast up to this row count; larger ones use a shuffle join.
_MAX_BROADCAST_ROWS = 2_000_000


def _explode_shingles(rows: DataFrame, shingle_words: int, *kept: str) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` (a word array), with the shingle count in ``places``."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    num_shingles = greatest(F.size("words") - shingle_words + 1, lit(1))
    return (
        rows.select(*kept, evaluate_once(words).alias("words"))
        .filter(F.size("words") > 0)
        .select(*kept, "words", explode(sequence(lit(1), num_shingles)).alias("place"))
        .select(
            *kept,
            num_shingles.alias("places"),
            F.slice("words", col("place"), shingle_words).alias("shingle"),
        )
    )


def _min_overlap(size: Column, threshold_percent: int) -> Column:
    return floor((threshold_percent * size + 99) / 100)


def _build_benchmark_shingles(
    benchmark: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Return the distinct shingles of each ``item``, flagging sketch members with ``in_sketch``."""
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", md5("text"))
    )
    shingles = (
        _explode_shingles(items, shingle_words, "item", "item_id")
        .drop("places")
        .distinct()
    )
    shingles = shingles.withColumn("hash", xxhash64("shingle"))
    template_hashes = (
        shingles.groupBy("hash").count().filter(col("count") > _TEMPLATE_ITEMS)
    )

    size = col("size")
    size_bucket = ceil(log(_PARTITION_GROWTH, size))
    max_size = greatest(size, floor(F.pow(lit(_PARTITION_GROWTH), size_bucket)))
    sketch_size = least(
        size, max_size - _min_overlap(max_size, threshold_percent) + _MIN_SKETCH_MATCHES
    )
    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(asc_nulls_first("count"), "hash"))
    ranked = shingles.join(template_hashes, "hash", "left").withColumns(
        {"size": count("*").over(item_window), "rank": rank}
    )
    return checkpoint_to_parquet(
        ranked.withColumns(
            {
                "in_sketch": col("rank") <= sketch_size,
                "least_overlap": _min_overlap(size, threshold_percent),
                "least_hits": sketch_size
                - (size - _min_overlap(size, threshold_percent)),
            }
        ).drop("count", "rank")
    )


@saved
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 75,
) -> DataFrame:
    """Return matching document (``doc_id``, ``text_hash``) and ``item_id`` pairs with their ``containment``.

    Containment is the fraction of the item's distinct shingles found anywhere in the document's
    text. Every pair at or above ``threshold_percent`` is returned. Other columns are ignored.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("The threshold must be above 0 and at most 100 percent")
    item_shingles = _build_benchmark_shingles(
        benchmark, shingle_words, threshold_percent
    )
    maybe_broadcast = (
        broadcast if item_shingles.count() <= _MAX_BROADCAST_ROWS else lambda df: df
    )
    key_cols = list(document_key())
    keyed_docs = docs.select("doc_id", "text").withColumns(document_key())

    sketches = item_shingles.filter("in_sketch").select(
        "hash", "item", "least_overlap", "least_hits"
    )
    doc_hashes = _explode_shingles(keyed_docs, shingle_words, *key_cols).select(
        *key_cols, "places", evaluate_once(xxhash64("shingle")).alias("hash")
    )
    candidate_pairs = checkpoint_to_parquet(
        doc_hashes.join(maybe_broadcast(sketches), "hash")
        .filter(col("places") >= col("least_overlap"))
        .groupBy(*key_cols, "item", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select(*key_cols, "item")
    )

    candidate_docs = join_null_safe(
        keyed_docs,
        broadcast_keys(candidate_pairs.select(*key_cols)),
        key_cols,
        "left_semi",
    )
    doc_shingles = (
        _explode_shingles(candidate_docs, shingle_words, *key_cols)
        .select(*key_cols, "shingle", xxhash64("shingle").alias("hash"))
        .join(
            maybe_broadcast(item_shingles.select("hash").distinct()),
            "hash",
            "left_semi",
        )
    )
    candidate_item_shingles = candidate_pairs.join(
        maybe_broadcast(
            item_shingles.select("item", "item_id", "size", "least_overlap", "shingle")
        ),
        "item",
    )
    return (
        join_null_safe(
            candidate_item_shingles,
            doc_shingles.drop("hash"),
            [*key_cols, "shingle"],
            "left_semi",
        )
        .groupBy(*key_cols, "item", "item_id", "size", "least_overlap")
        .count()
        .filter(col("count") >= col("least_overlap"))
        .select(*key_cols, "item_id", (col("count") / col("size")).alias("containment"))
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``containment`` (0 if no match) per input row."""
    key_cols = document_key()
    match_stats = (
        find_contamination(docs, benchmark, **kwargs)
        .groupBy(*key_cols)
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    joined_df = join_null_safe(
        docs.select("doc_id", "text").withColumns(key_cols).drop("text"),
        match_stats,
        list(key_cols),
        "left",
    )
    flagged_df = joined_df.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "containment",
    )
    return flagged_df.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, preserving all columns."""
    return anti_join(
        docs,
        broadcast_keys(find_contamination(docs, benchmark, **kwargs)),
        document_key(),
    )
