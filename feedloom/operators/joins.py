"""Many-to-one joins that handle skewed join keys.

Typical hot keys are the guest account, the feeds' default products and placeholder emails.
Reports that only need totals aggregate before joining and do not need this module.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from feedloom.execution import (
    estimate_size_bytes,
    fits_broadcast,
    materialize,
    get_shuffle_partitions,
)

Columns = str | Sequence[str]

_SAMPLE_FRACTION = 0.01

# Any key outside the top 256 has under 0.4% of the rows; adaptive query execution handles that skew.
_MAX_SALTED_KEYS = 256

# Salt buckets for hot keys are sized so that this many fill an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8

# Maximum compressed size of the hash join build side that one task holds in memory.
_MAX_HASH_JOIN_BYTES = 8 * 1024 * 1024


def _to_column_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _estimate_salt_buckets(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the salt bucket count for each hot key. Sampling affects only partition balance, not results."""
    sample = rows.select(key_hash.alias("key_hash")).sample(_SAMPLE_FRACTION, seed=0)
    top_keys = (
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS + 1)
    )
    key_counts = dict(top_keys.collect())
    sample_size = key_counts.pop(None, 0)
    total_buckets = get_shuffle_partitions(rows) * _SALT_BUCKETS_PER_PARTITION
    buckets_by_key = {
        key: math.ceil(total_buckets * count / sample_size)
        for key, count in key_counts.items()
        if count > 1
    }
    return {
        key: num_buckets
        for key, num_buckets in buckets_by_key.items()
        if num_buckets > 1
    }


def _prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter a large table by a small batch's keys during the scan to reduce shuffle volume."""
    if not fits_broadcast(rows):
        return table
    return table.join(broadcast(rows.select(*keys).distinct()), keys, "left_semi")


class LookupJoiner:
    """Joins ``rows`` to lookup tables that have one row per join key.

    Tables within the broadcast threshold are broadcast. Otherwise, hot keys (including null) are
    salted: their rows are bucketed by a hash of ``row_id``, which is deterministic across task
    retries, and the matching lookup row is replicated to each bucket.

    Detecting hot keys takes an extra scan of the key columns. If ``rows`` is expensive to compute, pass
    a cheaper DataFrame containing all of its keys, with a similar distribution, as ``keys_like``.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Columns,
        *,
        row_id: Columns,
        keys_like: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = _to_column_list(on)
        self._row_id = _to_column_list(row_id)
        self._keys_like = rows if keys_like is None else keys_like

    @cached_property
    def _slices(self) -> Column | None:
        """The number of salt buckets for each row's key, or None if there are no hot keys."""
        key_hash = xxhash64(*self._keys)
        buckets_by_key = _estimate_salt_buckets(self._keys_like, key_hash)
        if not buckets_by_key:
            return None
        bucket_map = map_from_arrays(
            lit(list(buckets_by_key)).cast("array<bigint>"),
            lit(list(buckets_by_key.values())),
        )
        return coalesce(try_element_at(bucket_map, key_hash), lit(1))

    def _rows_to_shuffle(self) -> tuple[DataFrame, list[str]]:
        """Return the rows and join keys for a shuffle join, salted if there are hot keys."""
        if self._slices is None:
            return self._rows, self._keys
        salt = pmod(xxhash64(*self._row_id), self._slices).cast("int")
        return self._rows.withColumn("_salt", salt), [*self._keys, "_salt"]

    def join(
        self, table: DataFrame, how: str = "inner", sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Join the rows to ``table``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        If ``table`` has not been computed yet, pass a materialized DataFrame as ``sized_like`` to estimate its size.
        """
        sized_like = table if sized_like is None else sized_like
        if fits_broadcast(sized_like):
            return self._rows.join(broadcast(table), self._keys, how)
        rows, join_keys = self._rows_to_shuffle()
        table = _prefilter_by_keys(table, self._keys_like, self._keys)
        if self._slices is not None:
            # Align the key types, since equal values of different types can hash differently.
            key_casts = {
                key: col(key).try_cast(rows.schema[key].dataType) for key in self._keys
            }
            salts = explode(sequence(lit(0), self._slices - 1))
            table = table.withColumns(key_casts).withColumn("_salt", salts)
        if (
            estimate_size_bytes(sized_like)
            <= get_shuffle_partitions(rows) * _MAX_HASH_JOIN_BYTES
        ):
            # Each table partition fits in memory, so use a hash join to avoid sorting the larger side.
            table = table.hint("shuffle_hash")
        return rows.join(table, join_keys, how).drop("_salt")


class CachedLookupJoiner(LookupJoiner):
    """A ``LookupJoiner`` for repeated joins: rows are shuffled and sorted once, then cached until the context exits."""

    _cached: tuple[DataFrame, list[str]] | None = None

    def _rows_to_shuffle(self) -> tuple[DataFrame, list[str]]:
        if self._cached is None:
            rows, join_keys = super()._rows_to_shuffle()
            partitioned = rows.repartition(
                get_shuffle_partitions(rows), *join_keys
            ).sortWithinPartitions(*join_keys)
            self._cached = partitioned.cache(), join_keys
        return self._cached

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached[0].unpersist()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Columns,
    how: str = "inner",
    *,
    row_id: Columns,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a single lookup join using ``LookupJoiner``."""
    return LookupJoiner(rows, on, row_id=row_id, keys_like=keys_like).join(table, how)


def flag_unknown_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    flag_column: str,
    *,
    row_id: Columns,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_column``, true where ``key`` is non-null and missing from the unique keys of ``table``.

    For a large table, only the distinct keys are shuffled. The unknown keys are usually few enough
    to broadcast, which avoids shuffling the wide rows. ``keys_like`` is an optional cheaper
    DataFrame that contains every key in ``rows``.
    """
    known_keys = table.select(key)
    if fits_broadcast(known_keys):
        flagged = rows.join(known_keys.withColumn(flag_column, lit(False)), key, "left")
        return flagged.withColumn(
            flag_column, coalesce(flag_column, col(key).isNotNull())
        )
    keys_like = rows if keys_like is None else keys_like
    distinct_keys = keys_like.select(key).dropna().distinct()
    unknown_keys = materialize(
        distinct_keys.join(
            _prefilter_by_keys(known_keys, keys_like, [key]), key, "left_anti"
        )
    )
    unknown_keys = unknown_keys.withColumn(flag_column, lit(True))
    flagged = lookup(
        rows, unknown_keys, key, "left", row_id=row_id, keys_like=keys_like
    )
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())
