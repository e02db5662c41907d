"""Compute intersection sizes for pairs of sets without shuffling a copy of both sets for every pair.

A set similar to a large group is paired with all of its members. Pairs are therefore hash-partitioned
into blocks, and each set is sent once to every block that needs it. A task holds one block's left
sets in memory and streams its right sets.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, xxhash64

from feedloom.execution import map_batches
from feedloom.llm.words import enumerate_counts

# Approximate number of left-set keys held in memory, and of key lookups performed, per block.
_BLOCK_KEYS = 1_000_000
_BLOCK_LOOKUPS = 100_000_000


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the keys each right set shares with its left ``partners``. Left sets must come first in each block."""
    rows = (
        (is_right, doc_id, size, keys.values.to_numpy(), partners.values)
        for batch in batches
        for is_right, doc_id, size, keys, partners in zip(
            *(batch[name].to_pylist() for name in ("is_right", "doc_id", "size")),
            batch["keys"],
            batch["partners"],
        )
    )
    for is_right, sets in groupby(rows, itemgetter(0)):
        if not is_right:
            _, left_ids, sizes, left_keys, _ = zip(*sets)
            left_ids = np.array(left_ids)
            sizes = np.array(sizes)
            lengths = np.array(list(map(len, left_keys)))
            codes, unique_keys = pd.factorize(pd.Index(np.concatenate(left_keys)))
            starts = np.cumsum(lengths) - lengths
            continue
        # The extra last slot absorbs the -1 index returned for keys that are in no left set.
        key_mask = np.zeros(len(unique_keys) + 1, bool)
        results = []
        for _, doc_id, size, keys, partners in sets:
            left_idx = np.searchsorted(left_ids, partners.to_numpy())
            right_codes = unique_keys.get_indexer(keys)
            pair_idx, pos = enumerate_counts(lengths[left_idx])
            key_mask[right_codes] = True
            overlaps = np.bincount(
                pair_idx[key_mask[codes[starts[left_idx][pair_idx] + pos]]],
                minlength=len(left_idx),
            )
            key_mask[right_codes] = False
            results.append(
                np.stack(
                    [
                        left_ids[left_idx],
                        np.full(len(left_idx), doc_id),
                        overlaps,
                        sizes[left_idx] + size,
                    ]
                )
            )
        yield pa.record_batch(
            list(np.hstack(results)), ["left", "right", "overlap", "size_sum"]
        )


def compute_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each (``left``, ``right``) pair with its shared key count ``overlap`` and the ``size_sum`` of its sets.

    ``sets`` must have one row per ``doc_id`` in ``pairs``, with its ``size`` and at most that many distinct ``keys``.
    """
    left_stats = (
        pairs.groupBy(col("left").alias("doc_id"))
        .count()
        .join(sets.select("doc_id", "size"), "doc_id")
    )
    # Each pair has a fixed overhead equivalent to 100 lookups, regardless of set size.
    num_keys, num_lookups = left_stats.agg(
        F.sum("size"), F.sum((col("size") + 100) * col("count"))
    ).first()
    left_buckets = math.ceil((num_keys or 1) / _BLOCK_KEYS)
    right_buckets = math.ceil((num_lookups or 1) / _BLOCK_LOOKUPS / left_buckets)
    block_id = pmod(xxhash64("left"), left_buckets) * right_buckets + pmod(
        xxhash64("right"), right_buckets
    )
    bucketed = pairs.withColumn("block", block_id.cast("int"))

    left_df = bucketed.select("block", col("left").alias("doc_id")).distinct()
    right_df = bucketed.groupBy("block", col("right").alias("doc_id")).agg(
        collect_list("left").alias("partners")
    )
    members = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "is_right", col("partners").isNotNull()
    )
    blocks = (
        members.join(sets.select("doc_id", "size", "keys"), "doc_id")
        .repartitionById(left_buckets * right_buckets, "block")
        .sortWithinPartitions("block", "is_right", "doc_id")
    )
    return map_batches(
        blocks,
        _count_overlaps,
        "left bigint, right bigint, overlap bigint, size_sum bigint",
    )
