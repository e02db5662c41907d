"""An exact Jaccard self-join on word shingles that returns similar pairs (links) or near-duplicate groups.

Shingles are ordered by ascending frequency for prefix filtering: two similar sets must share a shingle
in their prefixes, or two if the prefixes are extended by one. Following Deng, Tao and Li ("Overlap set
similarity joins with theoretical guarantees", 2018), the join is size-aware: small sets enumerate the
two-element subsets of their prefixes and use them as join keys, while large sets scan the posting
lists of single shingles. The size boundary is chosen to minimize the estimated cost.

When only groups are needed, pairs that are already connected are never generated. Each posting list is
processed in growing batches of pivots, and groups are merged between batches; a list of a million near
duplicates is resolved by the first batch in a million comparisons rather than a quadratic number. Near
duplicates also share most of their subsets, so sets are split by size only after that first batch,
based on the cost of the lists that are still active.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from feedloom.execution import union_all
from feedloom.llm.batches import encode_utf8
from feedloom.llm.corpus import broadcast_keys, checkpoint_to_parquet, saved, anti_join
from feedloom.llm.overlaps import compute_overlaps
from feedloom.llm.postings import KeyFrequencyIndex, Postings
from feedloom.llm.words import enumerate_counts, split_words
from feedloom.operators.identities import connected_components
from feedloom.operators.joins import lookup

# The number of pivots per posting list grows by this factor with each batch.
_PIVOT_BATCH_GROWTH = 32

# Maximum pivot batch size, which bounds the pivots collected into one row. Lists that remain active need more batches.
_MAX_INSTALMENT = 32**3

_POSTING_COLUMNS = ("doc_id", "size", "prefix", "group", "list", "reach", "probes")


@dataclass(frozen=True)
class _JaccardThreshold:
    """A minimum Jaccard similarity of ``percent``, evaluated with exact integer arithmetic."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("The threshold must be above 50 and at most 100 percent")

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return floor((self.percent * size + 99) / 100)


def _dedupe_by_doc_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    ids_are_unique = texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    return (
        texts
        if ids_are_unique
        else checkpoint_to_parquet(
            texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        )
    )


def _build_shingle_index(docs: DataFrame, width: int) -> KeyFrequencyIndex:
    def extract_shingles(batch: pa.RecordBatch) -> Postings:
        words = split_words([text.lower() for text in batch["text"].to_pylist()])
        widths = np.minimum(words.counts, width)
        rows, positions = enumerate_counts(
            np.where(words.counts, words.counts - widths + 1, 0)
        )
        keys = words.window_keys(rows, positions, widths[rows])
        return Postings(rows, keys, keys)

    return KeyFrequencyIndex(_dedupe_by_doc_id(docs), extract_shingles)


def _build_shingle_sets(
    shingle_index: KeyFrequencyIndex, threshold: _JaccardThreshold
) -> DataFrame:
    """Return each set's ``size``, plus its ``prefix`` length and shared ``keys`` if it shares enough to match.

    A shingle that is unique to one set counts only towards the size, and takes up one prefix position.
    """
    prefix_length = (F.size("keys") - threshold.least_overlap(col("size")) + 1).cast(
        "int"
    )
    # An empty set never matches, not even another empty set.
    sets = shingle_index.by_document().withColumn(
        "prefix", when(F.size("keys") > 0, prefix_length)
    )
    content_hash = struct(
        *(xxhash64(lit(seed), "keys").alias(f"hash{seed}") for seed in (1, 2))
    )
    is_all_shared = F.size("keys") == col("size")
    columns = {
        "keys": col("keys"),
        "prefix": col("prefix"),
        "content": when(is_all_shared, content_hash),
    }
    candidate_columns = (
        when(col("prefix") > 0, value).alias(name) for name, value in columns.items()
    )
    return checkpoint_to_parquet(sets.select("doc_id", "size", *candidate_columns))


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose set duplicates that of a smaller id, with the smallest id as ``original``."""
    content_hashes = sets.select("doc_id", "content").dropna()
    originals = content_hashes.groupBy("content").agg(F.min("doc_id").alias("original"))
    joined = lookup(content_hashes, originals, "content", row_id="doc_id")
    return checkpoint_to_parquet(
        joined.filter(col("doc_id") != col("original")).drop("content")
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the maximum prefix length for subset enumeration that minimizes the estimated cost.

    A small set costs up to one row per subset; a large set costs one per posting that it scans.
    Enumeration is never cheaper beyond twice the cost of a list, so few rows are collected to the driver.
    """
    prefix_length = col("prefix")
    saving = F.sum(col("scan_cost") - prefix_length * (prefix_length + 1) / 2)
    savings = dict(
        sets.filter(prefix_length < 2 * _PIVOT_BATCH_GROWTH)
        .groupBy(prefix_length)
        .agg(saving)
        .collect()
    )
    cumulative_savings = list(
        accumulate(savings.get(length, 0) for length in range(2 * _PIVOT_BATCH_GROWTH))
    )
    return cumulative_savings.index(max(cumulative_savings))


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Build one posting per prefix shingle of each set, with the shingle as its posting ``list`` key.

    ``reach`` is an upper bound on the overlap with any set whose first common shingles are the list's key.
    Two members of a list are compared if either has ``probes`` set.
    """
    # A single-shingle set can only match an identical set, and those are deduplicated beforehand.
    sets = sets.filter(col("size") > 1).withColumn(
        "shared", F.size("keys").cast("bigint")
    )
    postings = sets.select(
        "*", posexplode(F.slice("keys", 1, col("prefix"))).alias("skipped", "list")
    )
    columns = {
        "group": col("doc_id"),
        "reach": col("shared") - col("skipped"),
        "probes": lit(True),
    }
    return postings.withColumns(columns).select(*_POSTING_COLUMNS)


def _subset_entries(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each posting into two-element subsets by pairing its shingle with each later one in the extended prefix."""
    prefix_length = col("prefix")
    offset = (col("shared") - col("reach")).cast("int")
    prefixes = sets.select(
        "doc_id",
        F.size("keys").alias("shared"),
        F.slice("keys", 1, prefix_length + 1).alias("head"),
    )
    second_shingle = posexplode(
        F.slice("head", offset + 2, prefix_length - offset)
    ).alias("between", "second")
    columns = {
        "list": xxhash64("list", "second"),
        "reach": col("reach") - col("between"),
    }
    return (
        entries.join(prefixes, "doc_id")
        .select(*_POSTING_COLUMNS, second_shingle)
        .withColumns(columns)
        .select(*_POSTING_COLUMNS)
    )


def _argmax(column: str, score: Column) -> Column:
    """Return the ``column`` value with the highest integer ``score``, breaking ties consistently across lists.

    The score and tie-breaker are packed into one number, since a struct would force a sort-based aggregation.
    """
    return max_by(
        column,
        shiftleft(score.cast("bigint"), 24) + shiftrightunsigned(xxhash64(column), 40),
    )


def _filter_active_postings(
    entries: DataFrame, threshold: _JaccardThreshold, *, merged: bool = False
) -> DataFrame:
    """Keep the postings of active lists, meaning those that could still link two groups.

    Adds ``outsiders`` (the number of list members outside the largest group), ``is_outsider`` (whether
    this is one of them) and ``is_centre`` (whether this is the most central member). Until groups have
    been ``merged``, each posting is its own group.
    """
    entries = entries.select(*_POSTING_COLUMNS)
    size, max_overlap = col("size"), col("reach")
    group_stats = entries.withColumns(
        {
            "members": lit(1),
            "probed": col("probes"),
            # The smaller set of a similar pair has an overlap bound high enough to match a set of its own size.
            "least_size": when(threshold.is_reached(max_overlap, 2 * size), size),
            "centre": col("doc_id"),
            "centrality": floor(
                (col("probes").cast("int") + max_overlap / size) * 2**24
            ),
        }
    )
    aggregations = (
        bool_or("probed").alias("probed"),
        F.min("least_size").alias("least_size"),
        _argmax("centre", col("centrality")).alias("centre"),
    )
    if merged:
        group_stats = group_stats.groupBy("list", "group").agg(
            count("*").alias("members"),
            F.max("centrality").alias("centrality"),
            *aggregations,
        )
    list_stats = group_stats.groupBy("list").agg(
        _argmax("group", col("members")).alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        *aggregations,
    )
    active_lists = list_stats.filter(
        (col("outsiders") > 0) & col("probed") & col("least_size").isNotNull()
    )
    is_outsider = col("group") != col("largest")
    is_centre = col("doc_id") == col("centre")
    return checkpoint_to_parquet(
        lookup(entries, active_lists, "list", row_id="doc_id")
        .filter(threshold.is_reached(max_overlap, size + col("least_size")))
        .select(
            *_POSTING_COLUMNS,
            "outsiders",
            is_outsider.alias("is_outsider"),
            is_centre.alias("is_centre"),
        )
    )


def _split_by_set_size(
    entries: DataFrame,
    sets: DataFrame,
    boundary: int | None,
    threshold: _JaccardThreshold,
    *,
    merged: bool = False,
) -> DataFrame:
    """Return the active postings after switching small sets from single-shingle probes to subset probes.

    Small sets stay in the single-shingle lists only so that large sets can find them. Every pair still to
    be compared is in the active list of its first common shingle, so subsets only need to start with those.
    """
    if boundary is None:
        # Pivot batching ends a scan early, so a list costs at most one batch.
        scan_cost = F.sum(least("outsiders", lit(_PIVOT_BATCH_GROWTH))).alias(
            "scan_cost"
        )
        boundary = choose_size_boundary(
            entries.groupBy("doc_id", "prefix").agg(scan_cost)
        )
    if not boundary:
        return entries
    is_small = col("prefix") <= boundary
    shingle_postings = entries.select(*_POSTING_COLUMNS).withColumn("probes", ~is_small)
    subset_postings = _subset_entries(entries.filter(is_small), sets.filter(is_small))
    return _filter_active_postings(
        shingle_postings.union(subset_postings), threshold, merged=merged
    )


def _choose_pivots(entries: DataFrame, batch_size: int) -> DataFrame:
    """Add ``is_pivot`` to flag the active postings to compare in this batch.

    The pivots are a list's most central member and about ``batch_size`` members outside its largest
    group. Sampling uses the same hash in every list, so that the lists generate the same pairs.
    """
    is_sampled = (
        shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("outsiders")
        < batch_size
    )
    return entries.withColumn(
        "is_pivot", col("is_centre") | col("is_outsider") & is_sampled
    )


def _generate_candidate_pairs(
    entries: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Pair each pivot with the list members from other groups that pass the size and positional filters."""
    pivot_columns = ("doc_id", "size", "reach", "probes", "group")
    pivots = (
        entries.filter("is_pivot")
        .groupBy("list")
        .agg(collect_list(struct(*pivot_columns)).alias("pivots"))
    )

    def is_candidate(pivot: Column) -> Column:
        return (
            (pivot["group"] != col("group"))
            & (pivot["probes"] | col("probes"))
            & threshold.is_reached(
                least(pivot["reach"], "reach"), pivot["size"] + col("size")
            )
        )

    joined = lookup(entries, pivots, "list", row_id="doc_id")
    pairs = joined.select(
        "doc_id", explode(F.filter("pivots", is_candidate)["doc_id"]).alias("pivot")
    )
    return pairs.select(
        least("doc_id", "pivot").alias("left"),
        greatest("doc_id", "pivot").alias("right"),
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the pairs that meet the threshold, with their Jaccard ``similarity``."""
    overlap = col("overlap")
    size_sum = col("size_sum")
    similarity = (overlap / (size_sum - overlap)).alias("similarity")
    return (
        compute_overlaps(pairs, sets)
        .filter(threshold.is_reached(overlap, size_sum))
        .select("left", "right", similarity)
    )


def _relabel_groups(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """Set ``group`` to the label of ``key`` in ``groups``, falling back to the key itself."""
    labelled = lookup(
        rows,
        groups.select("node", "label").toDF(key, "label"),
        key,
        "left",
        row_id="doc_id",
    )
    return labelled.withColumn("group", coalesce("label", key)).drop("label")


def _cluster_similar_sets(
    sets: DataFrame, boundary: int | None, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` that has at least one link."""
    groups = sets.sparkSession.range(0).select(
        col("id").alias("node"), col("id").alias("label")
    )
    entries = _filter_active_postings(_build_prefix_postings(sets), threshold)
    batch_size = 0
    merged = False
    while not entries.isEmpty():
        entries = _choose_pivots(entries, batch_size)
        candidates = checkpoint_to_parquet(
            _generate_candidate_pairs(entries, threshold).distinct()
        )
        links = checkpoint_to_parquet(
            _verified(candidates, sets, threshold).drop("similarity")
        )
        # Drop the pivots, since each has now been compared with every possible match in its list.
        entries = entries.filter(~col("is_pivot"))
        if not links.isEmpty():
            groups = connected_components(links.union(groups.select("node", "label")))
            entries = _relabel_groups(entries, "doc_id", groups)
            merged = True
        entries = _filter_active_postings(entries, threshold, merged=merged)
        if not batch_size:
            entries = _split_by_set_size(
                entries, sets, boundary, threshold, merged=merged
            )
        batch_size = min(max(batch_size, 1) * _PIVOT_BATCH_GROWTH, _MAX_INSTALMENT)
    return groups


def _find_all_links(
    sets: DataFrame, boundary: int | None, threshold: _JaccardThreshold
) -> DataFrame:
    """Return all similar pairs of ``sets``, verifying each once even if it appears in several posting lists."""
    entries = _split_by_set_size(
        _filter_active_postings(_build_prefix_postings(sets), threshold),
        sets,
        boundary,
        threshold,
    )
    candidates = []
    while True:
        entries = _choose_pivots(entries, _MAX_INSTALMENT)
        candidates.append(_generate_candidate_pairs(entries, threshold))
        if (entries := entries.filter(~col("is_pivot"))).isEmpty():
            return _verified(
                checkpoint_to_parquet(union_all(candidates).distinct()), sets, threshold
            )
        entries = _filter_active_postings(entries, threshold)


class _PreparedSets(NamedTuple):
    """The ``sizes`` of all sets, the ``distinct`` sets that may have a match, and their duplicates (``copies``)."""

    sizes: DataFrame
    distinct: DataFrame
    copies: DataFrame


def _prepare_sets(
    docs: DataFrame, width: int, threshold: _JaccardThreshold
) -> _PreparedSets:
    sets = _build_shingle_sets(_build_shingle_index(docs, width), threshold)
    duplicates = _find_duplicate_sets(sets)
    candidate_sets = sets.filter(col("prefix") > 0).drop("content")
    distinct_sets = checkpoint_to_parquet(
        candidate_sets.join(broadcast_keys(duplicates), "doc_id", "left_anti")
    )
    return _PreparedSets(sets.select("doc_id", "size"), distinct_sets, duplicates)


class SimilarPairs(NamedTuple):
    """The full result of a similarity join. Documents with identical sets are represented by their smallest id.

    ``links`` has pairs of representatives, with ``left`` < ``right``, and their ``similarity``.
    ``members`` has every ``doc_id`` with its ``n_shingles`` and its ``representative``.
    """

    links: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other similar documents, including duplicates."""
        doc_counts = checkpoint_to_parquet(
            self.members.groupBy("representative").agg(count("*").alias("documents"))
        )
        pairs = self.links.select("left", "right")
        symmetric_pairs = pairs.union(pairs.select("right", "left")).toDF(
            "representative", "partner"
        )
        neighbours = lookup(
            symmetric_pairs,
            doc_counts.toDF("partner", "documents"),
            "partner",
            row_id="representative",
        )
        combined = doc_counts.unionByName(neighbours.drop("partner"))
        counts = checkpoint_to_parquet(
            combined.groupBy("representative").agg(
                (F.sum("documents") - 1).alias("n_links")
            )
        )
        return lookup(self.members, counts, "representative", row_id="doc_id").select(
            *self.members.columns, "n_links"
        )


@saved
def _compute_links_and_members(
    docs: DataFrame, width: int, threshold: _JaccardThreshold, boundary: int | None
) -> DataFrame:
    sets = _prepare_sets(docs, width, threshold)
    members = sets.sizes.join(sets.copies, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("original", "doc_id").alias("representative"),
    )
    return union_all([_find_all_links(sets.distinct, boundary, threshold), members])


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 75,
    boundary: int | None = None,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, using the same rules as ``near_duplicate_groups``.

    Identical sets cost one row each, but n distinct near duplicates produce up to n * (n - 1) / 2 links.
    To deduplicate, use the groups instead. A document without shingles represents only itself.
    """
    rows = _compute_links_and_members(
        docs, shingle_words, _JaccardThreshold(threshold_percent), boundary
    )
    return SimilarPairs(
        rows.filter(col("left").isNotNull()).select("left", "right", "similarity"),
        rows.filter(col("doc_id").isNotNull()).select(
            "doc_id", "n_shingles", "representative"
        ),
    )


@saved
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 75,
    boundary: int | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is reduced to its set of distinct word shingles, with A to Z lower-cased; a text
    shorter than ``shingle_words`` is one shingle. Two documents are linked if their Jaccard similarity
    is at least ``threshold_percent``. No link is missed; shingles are compared by 64-bit hashes.
    ``boundary`` overrides the maximum prefix length of a small set, which affects only performance.

    A null or blank text has no shingles and never matches. Rows with a null id are dropped, and rows
    that share an id are deduplicated by taking the maximum text. Other columns are ignored.
    """
    threshold = _JaccardThreshold(threshold_percent)
    sets = _prepare_sets(docs, shingle_words, threshold)
    groups = _cluster_similar_sets(sets.distinct, boundary, threshold)

    originals = sets.distinct.select("doc_id", col("doc_id").alias("original"))
    members = checkpoint_to_parquet(
        _relabel_groups(originals.unionByName(sets.copies), "original", groups).drop(
            "original"
        )
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = lookup(members, component_ids, "group", row_id="doc_id")
    return sets.sizes.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Rows with a null id are also kept."""
    groups = near_duplicate_groups(docs, shingle_words, threshold_percent)
    duplicate_ids = checkpoint_to_parquet(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return anti_join(docs, broadcast_keys(duplicate_ids), {"doc_id": col("doc_id")})
