"""Stream incoming Parquet files and apply each micro-batch to a store exactly once."""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from feedloom.execution import (
    estimate_size_bytes,
    materialize,
    scratch_scope,
    union_all,
)
from feedloom.filesystem import FileSystem
from feedloom.operators.staging import map_by_source
from feedloom.schemas import FILE_TABLES, SOURCES, TABLE_SCHEMAS
from feedloom.sources.store import Change, Store

logger = logging.getLogger(__name__)

_store_locks: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options for a stream.

    ``every`` is a trigger interval such as ``"5 minutes"``; if unset, the stream processes all available
    data and stops. ``files_per_batch`` caps the files per micro-batch from each inbox, oldest first.
    Ordered streams commit each micro-batch in ID order, in chunks of about ``part_bytes``.
    """

    every: str | None = None
    files_per_batch: int | None = None
    part_bytes: int = 64 * 1024**3


def read_inbox(
    spark: SparkSession, path: str, table_name: str, options: Pace
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of ``table_name``."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    # By default Spark silently ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(path)


def read_feed_inboxes(
    spark: SparkSession, inbox_paths: Mapping[str, str], options: Pace
) -> DataFrame:
    """Union the file tables of several sources into one stream with a ``source`` column."""
    return union_all(
        read_inbox(spark, path, FILE_TABLES[source], options).withColumn(
            "source", lit(source)
        )
        for source, path in inbox_paths.items()
    )


def split_feeds(
    batch_df: DataFrame, inbox_paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Split a micro-batch from ``read_feed_inboxes`` into one file table per source.

    Materialize the batch first: filters are not pushed down, so each table would scan every inbox.
    """
    return {
        source: batch_df.filter(col("source") == source).drop("source")
        for source in inbox_paths
    }


@contextmanager
def _open_locked_change(store: Store) -> Iterator[Change]:
    """Open a transaction under a per-store lock to prevent write conflicts between an application's streams."""
    with _store_locks.setdefault(
        store.location, threading.Lock()
    ), store.change() as txn:
        yield txn


def _start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    options: Pace,
    output_mode: str,
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _reject_stale_checkpoint(name: str, committed_batch_id: int, batch_id: int) -> None:
    if committed_batch_id > batch_id:
        raise RuntimeError(
            f"The checkpoint of the stream {name!r} is older than the store"
        )


def start_store_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Change, DataFrame], object],
    options: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` for each micro-batch in its own store transaction.

    The checkpoint is kept in the store, and the batch ID is committed atomically with the data.
    Writes are therefore idempotent: a batch replayed after a restart is skipped if already committed.
    """
    progress_key = f"stream/{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with _open_locked_change(store) as txn:
            _reject_stale_checkpoint(name, txn.marks.get(progress_key, -1), batch_id)
            if txn.marks.get(progress_key) == batch_id:
                # Force evaluation, since Spark only saves streaming state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(txn, batch_df)
            txn.marks[progress_key] = batch_id

    return _start(store, name, stream_df, process_batch_once, options, output_mode)


def _is_within_id_bounds(id_column: str, upper_bounds: Mapping[str, int]) -> Column:
    """Return a predicate matching rows whose ID is at or below the upper bound for their source."""
    return (
        coalesce(col(id_column) <= map_by_source(upper_bounds), lit(False))
        if upper_bounds
        else lit(False)
    )


def _compute_id_bounds(
    df: DataFrame, id_column: str, num_chunks: int
) -> list[dict[str, int]]:
    """Return each chunk's inclusive upper ID bounds by source. Multiple chunks cover the sources sequentially."""
    quantiles = percentile_approx(
        id_column, [index / num_chunks for index in range(num_chunks)]
    )
    source_stats = (
        df.groupBy("source")
        .agg(F.max(id_column).alias("last"), quantiles.alias("cuts"))
        .dropna()
        .collect()
    )
    if num_chunks == 1 or not source_stats:
        return [{row.source: row.last for row in source_stats}]
    return [
        {row.source: upper_bound}
        for row in sorted(source_stats, key=lambda row: SOURCES.index(row.source))
        for upper_bound in sorted(
            {min(quantile, row.last) for quantile in row.cuts[1:]} | {row.last}
        )
    ]


def start_ordered_store_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    id_column: str,
    write_batch: Callable[[Change, DataFrame], object],
    options: Pace,
) -> StreamingQuery:
    """Start a stream like ``start_store_stream``, for rows that must be applied in ID order per ``source``.

    Each micro-batch is read once and applied in chunks, each committed with the per-source high-water
    marks, so a restart resumes after the last committed chunk. Late rows, whose ID is at or below the
    high-water mark, are not applied: they are quarantined in ``late_<name>`` and a warning is logged.
    """
    progress_key = f"stream_ids/{name}"

    def process_batch_in_chunks(batch_df: DataFrame, batch_id: int) -> None:
        progress = store.snapshot().marks.get(
            progress_key, {"batch": -1, "applied": {}}
        )
        _reject_stale_checkpoint(name, progress["batch"], batch_id)
        with scratch_scope(store.spark):
            df = materialize(batch_df, store.spark)
            num_chunks = max(1, math.ceil(estimate_size_bytes(df) / options.part_bytes))
            for upper_bounds in _compute_id_bounds(
                df.filter(~_is_within_id_bounds(id_column, progress["applied"])),
                id_column,
                num_chunks,
            ):
                in_committed_range, is_first_chunk = (
                    _is_within_id_bounds(id_column, progress["applied"]),
                    progress["batch"] < batch_id,
                )
                with _open_locked_change(store) as txn:
                    if is_first_chunk and not df.filter(in_committed_range).isEmpty():
                        late_count = txn.log(
                            f"late_{name}", df.filter(in_committed_range)
                        ).count()
                        logger.warning(
                            "%d rows came out of order and were set aside in late_%s",
                            late_count,
                            name,
                        )
                    if is_first_chunk or upper_bounds:
                        write_batch(
                            txn,
                            df.filter(
                                ~in_committed_range
                                & _is_within_id_bounds(id_column, upper_bounds)
                            ),
                        )
                    txn.marks[progress_key] = progress = {
                        "batch": batch_id,
                        "applied": progress["applied"] | upper_bounds,
                    }

    return _start(store, name, stream_df, process_batch_in_chunks, options, "append")
