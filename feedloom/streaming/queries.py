"""Entry points that run the streaming jobs over a directory of Parquet tables.

Each function reads the tables in ``data_dir`` as streaming sources, processes all available data
into a new store in the shared scratch directory, and returns the stream's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.staging import REVIEW_FIELDS
from feedloom.operators.validation import RECORD_ID_COLUMNS
from feedloom.schemas import (
    DEFAULT_LOAD_DATE,
    EXTERNAL,
    FILE_TABLES,
    SOURCES,
    SURVEY,
    WEB,
)
from feedloom.sources.store import Store
from feedloom.sources.tables import table_path
from feedloom.streaming import loading, monitoring
from feedloom.streaming.inbox import Pace

# Order-independent streams process a large backlog in bounded micro-batches, so progress survives a restart.
# A table's files may not be in ID order, so the loading streams split a backlog by ID range instead.
_RATE_LIMITED_OPTIONS = Pace(files_per_batch=10_000)


def _get_inbox_paths(data_dir: str, *sources: str) -> dict[str, str]:
    return {source: table_path(data_dir, FILE_TABLES[source]) for source in sources}


def _run_streaming_import(
    spark: SparkSession, data_dir: str, load_date: date, *sources: str
) -> DataFrame:
    store = Store.over(spark, data_dir, "customers", "reviews")
    base_snapshot = store.snapshot()
    loading.start_import(
        store, _get_inbox_paths(data_dir, *sources), load_date
    ).awaitTermination()
    return store.snapshot().written_since(base_snapshot, "reviews")


def stream_ingest_feeds(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Import web and external files as a stream, and return the inserted reviews."""
    return _run_streaming_import(spark, data_dir, load_date, WEB, EXTERNAL).select(
        "source",
        *RECORD_ID_COLUMNS,
        "customer_id",
        "product_id",
        "rating",
        "comments",
        "review_date",
    )


def stream_ingest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import survey files as a stream, including new customers, and return the inserted reviews."""
    return _run_streaming_import(spark, data_dir, DEFAULT_LOAD_DATE, SURVEY).select(
        *RECORD_ID_COLUMNS, *REVIEW_FIELDS
    )


def stream_customer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of survey rows into the customers table, and return the updated table."""
    store = Store.over(spark, data_dir, "customers")
    loading.start_customer_upserts(
        store, table_path(data_dir, "temp_survey")
    ).awaitTermination()
    return store.read("customers")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, skipped files, records and rejects per source and day as the files arrive."""
    store = Store.over(spark, data_dir, "customers")
    monitoring.start_feed_health(
        store, _get_inbox_paths(data_dir, *SOURCES), _RATE_LIMITED_OPTIONS
    ).awaitTermination()
    return store.read("feed_health")


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly rating trend as reviews arrive."""
    store = Store.over(spark, data_dir)
    inbox_path = table_path(data_dir, "reviews")
    monitoring.start_monthly_trend(
        store, inbox_path, pace=_RATE_LIMITED_OPTIONS
    ).awaitTermination()
    return store.read("monthly_trend").orderBy("month")


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten products by rating as reviews arrive."""
    store = Store.over(spark, data_dir, "products")
    inbox_path = table_path(data_dir, "reviews")
    monitoring.start_top_products(
        store, inbox_path, pace=_RATE_LIMITED_OPTIONS
    ).awaitTermination()
    return store.read("product_chart")


def stream_flagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue low-rated reviews for follow-up as they arrive."""
    store = Store.over(spark, data_dir, "customers")
    inbox_path = table_path(data_dir, "reviews")
    monitoring.start_flagged_reviews(
        store, inbox_path, pace=_RATE_LIMITED_OPTIONS
    ).awaitTermination()
    return store.read("follow_up_queue")


def stream_complaint_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaint keywords per category over seven-day sliding windows as reviews arrive."""
    store = Store.over(spark, data_dir, "products")
    inbox_path = table_path(data_dir, "reviews")
    monitoring.start_complaint_windows(
        store, inbox_path, pace=_RATE_LIMITED_OPTIONS
    ).awaitTermination()
    return store.read("complaint_windows")
