"""Streaming jobs that load customers and reviews into a store.

Duplicates and conflicts are checked against the store's tables rather than streaming state. This
detects them regardless of age, without a watermark, even if a batch job wrote the original row.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedloom.plans.imports import load_feeds
from feedloom.plans.integration import build_merged_customers
from feedloom.schemas import SOURCES, SURVEY
from feedloom.sources.store import Change, Store
from feedloom.streaming.inbox import (
    Pace,
    read_feed_inboxes,
    read_inbox,
    split_feeds,
    start_ordered_store_stream,
)


def start_import(
    store: Store,
    inbox_paths: Mapping[str, str],
    load_date: date | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Run the validated import on each source's files as they arrive.

    Without a ``load_date``, web and external reviews use their batch's processing date. A survey record
    cannot reference a customer added by a later record, so its outcome is independent of batch boundaries.
    """
    inbox_paths = {
        source: inbox_paths[source] for source in sorted(inbox_paths, key=SOURCES.index)
    }

    def write_batch(txn: Change, batch_df: DataFrame) -> None:
        load_feeds(
            txn,
            split_feeds(batch_df, inbox_paths),
            load_date or date.today(),
            in_turn=True,
        )

    stream_df = read_feed_inboxes(store.spark, inbox_paths, pace)
    return start_ordered_store_stream(
        store,
        "_".join(["import", *inbox_paths]),
        stream_df,
        "file_id",
        write_batch,
        pace,
    )


def start_customer_upserts(
    store: Store, inbox_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert incoming ``temp_survey`` rows into customers, matching on ID or email and writing only changed rows."""

    def write_batch(txn: Change, batch_df: DataFrame) -> None:
        merged_df = build_merged_customers(txn, batch_df.drop("source"))
        txn.upsert(
            "customers", merged_df.filter(col("outcome") != "untouched").drop("outcome")
        )

    stream_df = read_inbox(store.spark, inbox_path, "temp_survey", pace).withColumn(
        "source", lit(SURVEY)
    )
    return start_ordered_store_stream(
        store, "customer_upserts", stream_df, "id", write_batch, pace
    )
