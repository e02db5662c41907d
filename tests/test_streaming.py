"""Tests that micro-batch streams match a single batch run after injected failures and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.equivalents import get_equivalent_sql
from feedloom.operators.staging import REVIEW_FIELDS
from feedloom.plans.recovery import FailingStore
from feedloom.schemas import CORE_TABLES, FILE_TABLES, SOURCES
from feedloom.sources.store import Store
from feedloom.streaming import loading, monitoring
from feedloom.streaming.inbox import Pace
from tests.expected import Expected
from tests.support import (
    LOAD_DATE,
    assert_same_rows,
    read_rows,
    collect_rows,
    create_store,
    write_rows,
)

NUM_BATCHES = 3


class FaultInjectionHarness:
    """Feeds the edge-case tables to a stream in three micro-batches and injects two failures."""

    def __init__(self, spark, data_dir: str, work_dir: Path):
        self._data_dir, self._folder = data_dir, work_dir
        self.store = create_store(
            spark, work_dir, **{name: read_rows(data_dir, name) for name in CORE_TABLES}
        )
        self.start = self.store.snapshot()

    def inbox(self, table: str) -> str:
        return str(self._folder / table)

    def inboxes(self, *sources: str) -> dict[str, str]:
        return {source: self.inbox(FILE_TABLES[source]) for source in sources}

    def deliver(self, batch: int, *tables: str) -> None:
        for table in tables:
            rows = read_rows(self._data_dir, table)
            path = self._folder / table / f"{batch}.parquet"
            write_rows(
                path,
                table,
                rows[
                    len(rows)
                    * batch
                    // NUM_BATCHES : len(rows)
                    * (batch + 1)
                    // NUM_BATCHES
                ],
            )
            os.utime(path, (1000 + batch, 1000 + batch))

    def run(self, start_stream, *tables: str) -> None:
        def restart_stream():
            start_stream(
                Store(self.store.spark, self.store.location)
            ).awaitTermination()

        self.deliver(0, *tables)
        restart_stream()
        # First failure: the batch is written but not committed to the store.
        self.deliver(1, *tables)
        with pytest.raises(StreamingQueryException, match="Stopped before publishing"):
            start_stream(FailingStore(self.store, changes=0)).awaitTermination()
        restart_stream()
        # Second failure: the batch is committed to the store but missing from Spark's checkpoint commit log.
        for name in ("1", ".1.crc"):
            next((self._folder / "store" / "_streams").glob("*/commits")).joinpath(
                name
            ).unlink()
        self.deliver(2, *tables)
        restart_stream()
        assert self.store.snapshot().version == self.start.version + NUM_BATCHES

    def added_reviews(self):
        added_df = self.store.snapshot().written_since(self.start, "reviews")
        review_ids = [
            review_id
            for (review_id,) in collect_rows(self.store.read("reviews"), "review_id")
        ]
        assert len(review_ids) == len(set(review_ids))
        return added_df


@pytest.fixture
def ordeal(spark, awkward_dir, tmp_path):
    return FaultInjectionHarness(spark, awkward_dir, tmp_path)


def test_feed_health(ordeal, awkward_dir):
    ordeal.run(
        lambda store: monitoring.start_feed_health(store, ordeal.inboxes(*SOURCES)),
        *FILE_TABLES.values(),
    )
    assert_same_rows(
        ordeal.store.read("feed_health"), Expected(awkward_dir).stream_feed_health()
    )


def test_customer_upserts(ordeal, awkward_dir):
    ordeal.run(
        lambda store: loading.start_customer_upserts(
            store, ordeal.inbox("temp_survey")
        ),
        "temp_survey",
    )
    assert_same_rows(
        ordeal.store.read("customers"), Expected(awkward_dir).stream_customer_upserts()
    )
    incomplete_ids = [
        row[:1] for row in read_rows(awkward_dir, "temp_survey") if None in row[1:4]
    ]
    assert_same_rows(
        ordeal.store.read("quarantine").select("origin_id"), incomplete_ids
    )


def test_survey_import(ordeal, awkward_dir):
    ordeal.run(
        lambda store: loading.start_import(store, ordeal.inboxes("survey")),
        "survey_files",
    )
    added_df = ordeal.added_reviews().select("file_id", "record_number", *REVIEW_FIELDS)
    assert_same_rows(added_df, Expected(awkward_dir).stream_ingest_survey())


def test_web_and_external_import(ordeal, awkward_dir):
    inboxes = ordeal.inboxes("web", "external")
    ordeal.run(
        lambda store: loading.start_import(store, inboxes, LOAD_DATE),
        "web_files",
        "external_files",
    )
    added_df = ordeal.added_reviews().select(
        "source", "file_id", "record_number", *REVIEW_FIELDS[:-1]
    )
    assert_same_rows(added_df, Expected(awkward_dir).stream_ingest_feeds())
    rejects_df = ordeal.store.read("rejects").drop(
        "context", "detail", "run_id", "logged_at"
    )
    assert_same_rows(
        rejects_df,
        (row for row in Expected(awkward_dir).rejected_records() if row[1] != "survey"),
    )


def test_top_products_update_each_batch_and_allow_reentry(spark, tmp_path):
    store = create_store(spark, tmp_path, products=[(1, "Kettle"), (2, "Lamp")])
    top_products = []
    for batch, (product_id, rating) in enumerate([(1, 4), (2, 5), (2, 1)]):
        write_rows(
            tmp_path / "inbox" / str(batch), "reviews", [(batch, 1, product_id, rating)]
        )
        monitoring.start_top_products(
            store, str(tmp_path / "inbox"), 1
        ).awaitTermination()
        top_products.append(collect_rows(store.read("product_chart"), "product_name"))
    assert top_products == [[("Kettle",)], [("Lamp",)], [("Kettle",)]]
    assert store.read("product_totals_upserts").count() == 2


def test_each_input_row_is_read_once(ordeal):
    ordeal.deliver(0, *FILE_TABLES.values())
    query = monitoring.start_feed_health(ordeal.store, ordeal.inboxes(*SOURCES))
    query.awaitTermination()
    (file_count,) = ordeal.store.read("feed_health").groupBy().sum("files").first()
    assert sum(progress.numInputRows for progress in query.recentProgress) == file_count


def test_upsert_writes_only_changed_customer_and_stores_late_rows_separately(
    spark, tmp_path
):
    store = create_store(
        spark,
        tmp_path,
        customers=[(n, "Stored", f"{n}@shop.example") for n in range(500)],
    )
    start = store.snapshot()
    for mtime, (row_id, name) in enumerate([(2, "Newer"), (1, "Older")]):
        write_rows(
            tmp_path / "inbox" / name,
            "temp_survey",
            [(row_id, 7, name, "7@shop.example")],
        )
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    loading.start_customer_upserts(
        store, str(tmp_path / "inbox"), Pace(files_per_batch=1)
    ).awaitTermination()
    assert collect_rows(
        store.read("customers").filter("name != 'Stored'"), "customer_id", "name"
    ) == [(7, "Newer")]
    assert collect_rows(store.read("late_customer_upserts"), "id", "name") == [
        (1, "Older")
    ]
    assert (
        store.snapshot().written_since(start, "customers").isEmpty()
        and store.read("customers_upserts").count() == 1
    )


def test_backlog_is_committed_by_id_range_and_resumes_after_last_commit(
    ordeal, awkward_dir
):
    for batch in range(NUM_BATCHES):
        ordeal.deliver(batch, "temp_survey")
    inbox = ordeal.inbox("temp_survey")
    options = Pace(
        part_bytes=sum(file.stat().st_size for file in Path(inbox).iterdir()) // 2
    )
    with pytest.raises(StreamingQueryException, match="Stopped before publishing"):
        loading.start_customer_upserts(
            FailingStore(ordeal.store, changes=1), inbox, options
        ).awaitTermination()
    assert ordeal.store.snapshot().version == ordeal.start.version + 1
    loading.start_customer_upserts(ordeal.store, inbox, options).awaitTermination()
    assert_same_rows(
        ordeal.store.read("customers"), Expected(awkward_dir).stream_customer_upserts()
    )
    assert "late_customer_upserts" not in ordeal.store.snapshot().tables


def test_file_with_old_modification_time_is_still_processed(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[(1, "Ann", "ann@shop.example")])
    for review_id, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
        write_rows(
            tmp_path / "inbox" / str(review_id), "reviews", [(review_id, 1, 1, 1)]
        )
        os.utime(tmp_path / "inbox" / str(review_id), (mtime, mtime))
        monitoring.start_flagged_reviews(
            store, str(tmp_path / "inbox")
        ).awaitTermination()
    assert store.read("follow_up_queue").count() == 2
