"""Find, for every document, which of its hashed word windows also occur in other documents.

A corpus has about as many postings (key, document) as words, and most keys occur once. Postings are
therefore packed for the shuffle: each task buffers them into one large row of arrays per key bucket.
Unshared keys are dropped within each bucket, and the rest are repacked and shuffled to document buckets.

A sample of the documents is used to size the buckets and detect hot keys. Hot keys are known to be
shared and need not be co-located, so their postings are partitioned by document. The sample affects
only load balancing and key order: every posting is counted. Partitioning depends only on a posting's
key and document, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, size, when, xxhash64

from feedloom.execution import map_batches, get_shuffle_partitions
from feedloom.llm.batches import CHUNK_BYTES, build_list_array, split_batches
from feedloom.llm.corpus import checkpoint_to_parquet
from feedloom.llm.words import mix64

# Target postings per bucket. A task holds one bucket in memory at a time, at about 100 bytes per posting.
_BUCKET_POSTINGS = 500_000

# Maximum buckets per task, chosen so that a task can sort its rows without spilling.
_BUCKETS_PER_TASK = 16

# Buffer postings until each bucket's row has about this many, up to the per-task limit.
_POSTINGS_PER_ROW = 1024
_MAX_BUFFERED_POSTINGS = 3_000_000

# Hash this much text at a time so that the arrays fit in the CPU cache.
_HASHED_BYTES = 256 * 1024

# Sample one in this many texts. Always include long texts, since a few of them could outweigh the rest.
_SAMPLE_STEP = 16
_LONG_TEXT_BYTES = 256 * 1024

# A hot key has at least this fraction of all postings, which caps the broadcast table at 2^20 keys.
_HOT_KEY_FRACTION = 2**-20
_MIN_HOT_POSTINGS = 32

# An input chunk counts towards hot key detection only if the key has at least this many postings in it.
_MIN_CHUNK_POSTINGS = 3

_MAX_DOC_ID = np.iinfo(np.int64).max


class Postings(NamedTuple):
    """Keys and their source row indices. ``routes`` determines the bucket and must be equal for equal keys."""

    rows: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def row_keys(rows: np.ndarray, keys: np.ndarray) -> pd.Index:
    """Build a composite key for each (row, key) pair, for per-row membership tests."""
    return pd.Index(keys + mix64(rows).view(np.int64))


def _distinct_postings(
    batches: Iterable[pa.RecordBatch],
    extract_postings: Callable[[pa.RecordBatch], Postings],
    piece_bytes: int,
) -> Iterator[tuple[pa.RecordBatch, Postings]]:
    """Yield each input chunk with its postings, deduplicated within each row."""
    for chunk in split_batches(batches, piece_bytes=piece_bytes):
        postings = extract_postings(chunk)
        is_first = ~row_keys(postings.rows, postings.keys).duplicated()
        yield chunk, Postings(*(values[is_first] for values in postings))


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with its slice of each column serialized as bytes."""
    order = np.argsort(buckets, kind="stable")
    lengths = np.bincount(buckets)
    bucket_ids = np.flatnonzero(lengths)
    bounds = np.append(0, np.cumsum(lengths[bucket_ids]))

    def to_binary(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((values.itemsize * bounds).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(bucket_ids), [None, offsets, pa.py_buffer(values[order])]
        )

    return pa.record_batch(
        {
            "bucket": bucket_ids,
            **{name: to_binary(values) for name, values in columns.items()},
        }
    )


def _pack_buffered(
    parts: Iterable[dict[str, np.ndarray]], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Buffer parts for ``_pack_buckets``. Packing them individually would emit one row per part per bucket."""
    buffer, num_buffered = [], 0

    def flush() -> pa.RecordBatch:
        return _pack_buckets(
            **{
                name: np.concatenate([part.pop(name) for part in buffer])
                for name in list(buffer[0])
            }
        )

    for part in parts:
        buffer.append(part)
        num_buffered += len(part["buckets"])
        if num_buffered >= min(buckets * _POSTINGS_PER_ROW, _MAX_BUFFERED_POSTINGS):
            yield flush()
            buffer, num_buffered = [], 0
    if num_buffered:
        yield flush()


def _unpack_buckets(
    batches: Iterable[pa.RecordBatch], *dtypes: type
) -> Iterator[list[np.ndarray]]:
    """Yield the full column arrays of each bucket. The packed rows must be sorted by bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        _, *columns = zip(*bucket_rows)
        yield [
            np.frombuffer(b"".join(parts), dtype)
            for parts, dtype in zip(columns, dtypes)
        ]


def _assign_buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(values) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occur more than once. Duplicates are rare, so sorting is faster than hashing every key."""
    sorted_keys = np.sort(keys)
    return pd.Index(keys).isin(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])


def _count_and_min_id(
    codes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count and minimum document id of each code, indexed by code."""
    counts = np.bincount(codes)
    min_ids = np.full(len(counts), _MAX_DOC_ID)
    np.minimum.at(min_ids, codes, doc_ids)
    return counts, min_ids


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` with the faster ``np.sort`` by packing rank (high bits) and index (low bits)."""
    ranks, _ = pd.factorize(values, sort=True)
    return np.sort(ranks << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group postings by document. A count of 0 marks a sentinel posting whose key is the document's size."""
    for doc_ids, keys, counts in _unpack_buckets(batches, np.int64, np.int64, np.int64):
        order = np.argsort(keys)
        for values in (counts, doc_ids):
            order = order[_stable_argsort(values[order])]
        doc_indices, ids = pd.factorize(doc_ids[order])
        keys, counts = keys[order], counts[order]
        sizes = keys[np.searchsorted(doc_indices, np.arange(len(ids)))]
        lists = (
            build_list_array(values[counts > 0], doc_indices[counts > 0], len(ids))
            for values in (keys, counts)
        )
        yield pa.record_batch(
            [pa.array(ids), pa.array(sizes), *lists],
            ["doc_id", "size", "keys", "counts"],
        )


class KeyFrequencyIndex:
    """Document frequencies of the keys that ``extract_postings`` returns for each chunk of ``docs``.

    ``docs`` must have a non-null ``doc_id`` and a binary ``text`` column. It is scanned twice, but only
    the sample is hashed twice.
    """

    def __init__(
        self, docs: DataFrame, extract_postings: Callable[[pa.RecordBatch], Postings]
    ):
        self._docs = docs
        self._find = extract_postings

    def _estimates(self) -> tuple[int, pd.DataFrame]:
        """Estimate total postings and, per hot key, its ``postings`` and an upper bound on its minimum ``doc_id``."""
        extract_postings = self._find

        def count_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            null_array = pa.nulls(1, pa.int64())
            for chunk, postings in _distinct_postings(
                batches, extract_postings, CHUNK_BYTES
            ):
                doc_ids, weights = (
                    chunk[name].to_numpy()[postings.rows]
                    for name in ("doc_id", "weight")
                )
                # Each document's size is shuffled as one extra posting.
                chunk_total = (
                    weights.sum(keepdims=True) + chunk["weight"].to_numpy().sum()
                )
                yield pa.record_batch(
                    {"key": null_array, "doc_id": null_array, "postings": chunk_total}
                )
                codes, keys = pd.factorize(postings.keys)
                counts, min_ids = _count_and_min_id(codes, doc_ids)
                is_frequent = counts >= _MIN_CHUNK_POSTINGS
                estimates = np.bincount(codes, weights)[is_frequent].astype(np.int64)
                yield pa.record_batch(
                    {
                        "key": keys[is_frequent],
                        "doc_id": min_ids[is_frequent],
                        "postings": estimates,
                    }
                )

        weight = (
            when(octet_length("text") > _LONG_TEXT_BYTES, 1)
            .otherwise(_SAMPLE_STEP)
            .cast("bigint")
        )
        sample = self._docs.withColumn("weight", weight).where(
            xxhash64("doc_id") % col("weight") == 0
        )
        stats = checkpoint_to_parquet(
            map_batches(
                sample, count_postings, "key bigint, doc_id bigint, postings bigint"
            )
        )
        total_postings = (
            stats.where(col("key").isNull()).agg(F.sum("postings")).first()[0] or 1
        )
        by_key = stats.dropna(subset="key").groupBy("key")
        key_stats = by_key.agg(
            F.sum("postings").alias("postings"), F.min("doc_id").alias("doc_id")
        )
        hot_keys = key_stats.where(
            col("postings")
            >= max(_MIN_HOT_POSTINGS, total_postings * _HOT_KEY_FRACTION)
        )
        return total_postings, hot_keys.toArrow().to_pandas().set_index("key")

    def shared(self, *, only_repeats: bool = False) -> DataFrame:
        """Return the rows of ``by_document`` that have at least one shared key."""
        return self.by_document(only_repeats=only_repeats).where(size("keys") > 0)

    def by_document(self, *, only_repeats: bool = False) -> DataFrame:
        """Return each ``doc_id`` with its ``size`` in keys, its shared ``keys`` (rarest first), and their ``counts``.

        A count is the key's document frequency, which is estimated for hot keys. Key order is
        consistent across documents. With ``only_repeats``, each key is omitted from the document
        with the smallest id that contains it.
        """
        spark = self._docs.sparkSession
        extract_postings = self._find
        total_postings, hot_keys = self._estimates()
        min_buckets = math.ceil(total_postings / _BUCKET_POSTINGS)
        tasks = max(
            min(get_shuffle_partitions(self._docs), min_buckets),
            math.ceil(min_buckets / _BUCKETS_PER_TASK),
        )
        buckets = tasks * math.ceil(min_buckets / tasks)
        hot_keys_bc = spark.sparkContext.broadcast(hot_keys)

        def lookup_hot_keys(column: str, keys: np.ndarray, default: int) -> np.ndarray:
            """Look up ``column`` in the hot key table for each key, using ``default`` for keys that are not hot."""
            indices = hot_keys_bc.value.index.get_indexer(keys)
            values = np.full(len(keys), default)
            is_hot = indices >= 0
            values[is_hot] = hot_keys_bc.value[column].to_numpy()[indices[is_hot]]
            return values

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, np.ndarray]]:
            for chunk, (rows, keys, routes) in _distinct_postings(
                batches, extract_postings, _HASHED_BYTES
            ):
                ids = chunk["doc_id"].to_numpy()
                doc_ids = ids[rows]
                is_known_repeat = doc_ids > lookup_hot_keys("doc_id", keys, _MAX_DOC_ID)
                yield {
                    "buckets": _assign_buckets(
                        np.append(np.where(is_known_repeat, doc_ids, routes), ids),
                        buckets,
                    ),
                    "doc_ids": np.append(doc_ids, ids),
                    "keys": np.append(keys, np.bincount(rows, minlength=len(ids))),
                    "is_size": np.repeat([False, True], [len(keys), len(ids)]),
                }

        def filter_shared(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, np.ndarray]]:
            def bucket_by_document(
                doc_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
            ) -> dict[str, np.ndarray]:
                return {
                    "buckets": _assign_buckets(doc_ids, buckets),
                    "doc_ids": doc_ids,
                    "keys": keys,
                    "counts": counts,
                }

            for doc_ids, keys, is_size in _unpack_buckets(
                batches, np.int64, np.int64, np.bool_
            ):
                yield bucket_by_document(
                    doc_ids[is_size], keys[is_size], np.zeros(is_size.sum(), np.int64)
                )
                doc_ids, keys = doc_ids[~is_size], keys[~is_size]
                hot_counts = lookup_hot_keys("postings", keys, 0)
                is_shared = (hot_counts > 0) | _is_duplicated(keys)
                doc_ids, keys, hot_counts = (
                    doc_ids[is_shared],
                    keys[is_shared],
                    hot_counts[is_shared],
                )
                codes, uniques = pd.factorize(keys)
                counts, min_ids = _count_and_min_id(codes, doc_ids)
                counts = np.where(hot_counts, hot_counts, counts[codes])
                if only_repeats:
                    is_repeat = (
                        doc_ids
                        > np.minimum(
                            min_ids, lookup_hot_keys("doc_id", uniques, _MAX_DOC_ID)
                        )[codes]
                    )
                    doc_ids, keys, counts = (
                        doc_ids[is_repeat],
                        keys[is_repeat],
                        counts[is_repeat],
                    )
                yield bucket_by_document(doc_ids, keys, counts)

        def pack_and_shuffle(
            rows: DataFrame, make_parts: Callable, last_column: str
        ) -> DataFrame:
            packed_schema = (
                f"bucket bigint, doc_ids binary, keys binary, {last_column} binary"
            )
            packed = map_batches(
                rows,
                lambda batches: _pack_buffered(make_parts(batches), buckets),
                packed_schema,
            )
            return packed.repartitionById(
                tasks, (col("bucket") % tasks).cast("int")
            ).sortWithinPartitions("bucket")

        doc_buckets = pack_and_shuffle(
            pack_and_shuffle(self._docs, emit_postings, "is_size"),
            filter_shared,
            "counts",
        )
        schema = "doc_id bigint, size bigint, keys array<bigint>, counts array<bigint>"
        return map_batches(doc_buckets, _group_by_document, schema)
