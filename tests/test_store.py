"""Tests for the store: atomic transactions, declared schemas, views and file cleanup."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedloom.execution import (
    run_concurrently,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_checkpoint_dir,
)
from feedloom.plans.maintenance import compact, delete_customers
from feedloom.plans.setup import create_feedback_store, register_views
from feedloom.reports.views import VIEWS
from feedloom.sources.store import WriteConflictError, Store
from tests.support import assert_same_rows, create_df, collect_rows, create_store

ANN = (1, "Ann", "ann@shop.example", "North")
BOB = (2, "Bob", "bob@shop.example", None)


def test_aborted_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[ANN], reviews=[(1, 1)])
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace("customers", create_df(spark, "customers", [BOB]))
        assert collect_rows(txn.read("customers")) == [BOB]
        raise InterruptedError
    reopened_store = Store(spark, store.location)
    assert collect_rows(reopened_store.read("customers")) == [ANN]
    assert len(reopened_store.unused_folders()) == 1


def test_conflicting_write_fails_and_preserves_first_commit(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[])
    with pytest.raises(WriteConflictError), store.change() as txn:
        txn.append("customers", create_df(spark, "customers", [ANN]))
        with Store(spark, store.location).change() as concurrent_txn:
            concurrent_txn.append("customers", create_df(spark, "customers", [BOB]))
    assert collect_rows(store.read("customers")) == [BOB]


def test_transaction_fails_on_read_write_conflict(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[ANN])
    with pytest.raises(WriteConflictError), store.change() as txn:
        txn.append(
            "reviews", txn.read("customers").selectExpr("1 review_id", "customer_id")
        )
        delete_customers(
            store, create_df(spark, "customer_requests", [(1, "delete", 1)])
        )
    assert store.read("reviews").isEmpty()


def test_new_store_instance_reads_latest_version(spark, tmp_path):
    for number in range(1, 14):
        with Store(spark, str(tmp_path)).change() as txn:
            txn.marks["number"] = number
        assert Store(spark, str(tmp_path)).snapshot().marks == {"number": number}


def test_review_source_defaults_to_survey(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.append(
            "reviews",
            create_df(
                spark, "review_id int, customer_id int, note string", [(1, 2, "x")]
            ),
        )
    assert collect_rows(store.read("reviews")) == [
        (1, 2, None, None, None, None, "survey")
    ]
    assert collect_rows(store.snapshot().read("reviews", lineage=True), "note") == [
        ("x",)
    ]


def test_rerunning_setup_inserts_only_new_products(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[ANN])
    create_feedback_store(store, [(1, "Kettle", "Cookware", Decimal("9.50"))])
    create_feedback_store(store, [(1, "Renamed", None, None), (2, "Lamp", None, None)])
    assert sorted(collect_rows(store.read("products"), "name")) == [
        ("Kettle",),
        ("Lamp",),
    ]
    assert collect_rows(store.read("customers")) == [ANN]


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    store = create_store(spark, tmp_path, reviews=[(n, n) for n in range(3, 5000)])
    large_files = store.read("reviews").inputFiles()
    for n in range(3):
        with store.change() as txn:
            txn.append("reviews", create_df(spark, "reviews", [(n, n)]))
    compact(store, small_bytes=20_000)
    assert len(set(store.read("reviews").inputFiles()) - set(large_files)) == 1
    assert sorted(collect_rows(store.read("reviews"), "review_id")) == [
        (n,) for n in range(5000)
    ]


def test_views_reflect_new_commits(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[ANN])
    register_views(store)
    assert spark.sql("SELECT * FROM v_flagged_reviews").count() == 0
    with store.change() as txn:
        txn.append(
            "reviews", create_df(spark, "reviews", [(7, 1, None, 2, "Too slow")])
        )
    assert collect_rows(
        spark.sql("SELECT review_id, customer_name FROM v_flagged_reviews")
    ) == [(7, "Ann")]
    assert collect_rows(spark.sql("SELECT complaint_type FROM v_analysis_full")) == [
        ("slow",)
    ]


def test_views_reflect_commits_from_another_store_instance(spark, tmp_path):
    reviews = [(1, 1, 1, 5), (2, 1, 2, 1)]
    store = create_store(
        spark, tmp_path, customers=[ANN], products=[(1, "Kettle")], reviews=reviews
    )
    register_views(store)
    assert all(spark.table(name).count() for name in VIEWS)
    delete_customers(
        Store(spark, store.location),
        create_df(spark, "customer_requests", [(1, "delete", 1)]),
    )
    create_store(spark, tmp_path / "unrelated", customers=[ANN], reviews=reviews)
    assert not any(spark.table(name).count() for name in VIEWS)


def test_view_registration_and_commit_trigger_no_spark_jobs(
    spark, as_if_large, tmp_path
):
    store = create_store(spark, tmp_path, customers=[ANN], reviews=[(1, 1)])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "views")
    register_views(store)
    with store.change() as txn:
        txn.marks["touched"] = True
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("views")) == 1


def test_upserts_override_existing_rows_until_table_is_replaced(spark, tmp_path):
    store = create_store(spark, tmp_path, customers=[ANN, BOB])
    for name in ("Anna", "Annie"):
        with store.change() as txn:
            txn.upsert(
                "customers", create_df(spark, "customers", [(1, name), (3, name)])
            )
    compact(store)
    assert_same_rows(
        collect_rows(store.read("customers"), "customer_id", "name"),
        [(1, "Annie"), (2, "Bob"), (3, "Annie")],
    )
    delete_customers(store, create_df(spark, "customer_requests", [(1, "delete", 1)]))
    assert_same_rows(
        collect_rows(store.read("customers"), "name"), [("Bob",), ("Annie",)]
    )


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    temp_dfs = []
    result_df = materialize_with_cleanup(
        spark, lambda: temp_dfs.append(materialize(spark.range(3))) or temp_dfs[0]
    )
    assert (
        result_df.count() == 3
        and not Path(urlparse(temp_dfs[0].inputFiles()[0]).path).exists()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def write_temp_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_path = write_temp_file(spark.range(3))
    with scratch_scope(spark):
        paths = [
            write_temp_file(spark.range(3)),
            *run_concurrently(spark, lambda: write_temp_file(spark.range(3))),
        ]
        assert all(path.exists() for path in paths)
    assert unscoped_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
