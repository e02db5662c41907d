"""Streaming jobs that update reports. Rows are aggregated by event day or month, however late they arrive.

Aggregates keyed on review columns are kept in Spark's streaming state. Counts that require a join are
computed per micro-batch, where the join is protected against key skew, and added to a summary table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower
from pyspark.sql.streaming import StreamingQuery

from feedloom.execution import materialize
from feedloom.functions.keywords import complaint_type
from feedloom.functions.ratings import NEGATIVE_UP_TO
from feedloom.operators.totals import aggregate_ratings
from feedloom.operators.validation import check_customer_exists, validate_feeds
from feedloom.plans.summaries import add_to_summary
from feedloom.reports.complaints import complaint_windows
from feedloom.reports.feeds import feed_health
from feedloom.reports.listings import with_customer
from feedloom.reports.products import product_chart
from feedloom.reports.trends import monthly_totals, rating_trend
from feedloom.reports.views import FLAGGED_COLUMNS
from feedloom.sources.store import Change, Store
from feedloom.streaming.inbox import (
    Pace,
    read_feed_inboxes,
    read_inbox,
    split_feeds,
    start_store_stream,
)


def start_monthly_trend(
    store: Store, inbox_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update the ``monthly_trend`` table as reviews arrive. Streaming state holds one row per month."""

    def write_batch(txn: Change, totals_df: DataFrame) -> None:
        txn.replace("monthly_trend", rating_trend(totals_df))

    totals_df = monthly_totals(read_inbox(store.spark, inbox_path, "reviews", pace))
    return start_store_stream(
        store, "monthly_trend", totals_df, write_batch, pace, output_mode="complete"
    )


def start_top_products(
    store: Store, inbox_path: str, k: int = 10, pace: Pace = Pace()
) -> StreamingQuery:
    """Write the top ``k`` products by rating to ``product_chart`` after each micro-batch.

    Streaming state holds every product's totals, so a product can re-enter the top ``k``. Each batch
    emits and upserts only the totals that changed.
    """

    def write_batch(txn: Change, totals_df: DataFrame) -> None:
        txn.upsert("product_totals", totals_df)
        txn.replace(
            "product_chart",
            product_chart(txn.read("product_totals"), txn.read("products"), k),
        )

    totals_df = aggregate_ratings(
        read_inbox(store.spark, inbox_path, "reviews", pace).dropna(
            subset="product_id"
        ),
        "product_id",
    )
    return start_store_stream(
        store, "product_chart", totals_df, write_batch, pace, output_mode="update"
    )


def start_flagged_reviews(
    store: Store, inbox_path: str, max_rating: int = NEGATIVE_UP_TO, pace: Pace = Pace()
) -> StreamingQuery:
    """Append low-rated reviews, with contact details and complaint type, to ``follow_up_queue``."""

    def write_batch(txn: Change, low_rated_df: DataFrame) -> None:
        flagged_df = with_customer(low_rated_df, txn.read("customers"), "email")
        flagged_df = flagged_df.withColumn("lowered", lower("comments"))
        complaint_type_col = complaint_type(col("lowered")).alias("complaint_type")
        txn.append(
            "follow_up_queue", flagged_df.select(*FLAGGED_COLUMNS, complaint_type_col)
        )

    low_rated_df = read_inbox(store.spark, inbox_path, "reviews", pace).filter(
        col("rating") <= max_rating
    )
    return start_store_stream(store, "follow_up_queue", low_rated_df, write_batch, pace)


def start_complaint_windows(
    store: Store, inbox_path: str, window_days: int = 7, pace: Pace = Pace()
) -> StreamingQuery:
    """Update ``complaint_windows`` with keyword counts per category over sliding windows of ``window_days`` days."""

    def write_batch(txn: Change, reviews_df: DataFrame) -> None:
        counts_df = complaint_windows(reviews_df, txn.read("products"), window_days)
        add_to_summary(
            txn, "complaint_windows", counts_df, ["window_start", "category", "keyword"]
        )

    reviews_df = read_inbox(store.spark, inbox_path, "reviews", pace).select(
        "product_id", "review_date", "comments"
    )
    return start_store_stream(store, "complaint_windows", reviews_df, write_batch, pace)


def start_feed_health(
    store: Store, inbox_paths: Mapping[str, str], pace: Pace = Pace()
) -> StreamingQuery:
    """Update ``feed_health`` with counts of files, skipped files, records and rejects per source and day."""
    inbox_paths = dict(sorted(inbox_paths.items()))

    def write_batch(txn: Change, batch_df: DataFrame) -> None:
        records_df = validate_feeds(
            split_feeds(materialize(batch_df, store.spark), inbox_paths)
        ).drop("context")
        records_df = check_customer_exists(records_df, txn.read("customers"))
        add_to_summary(txn, "feed_health", feed_health(records_df), ["source", "day"])

    return start_store_stream(
        store,
        "feed_health",
        read_feed_inboxes(store.spark, inbox_paths, pace),
        write_batch,
        pace,
    )
