"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from feedloom.catalog import discover_queries
from feedloom.operators.duplicates import (
    classify_staged,
    dedupe_reviews,
    get_review_keys,
)
from feedloom.operators.joins import flag_unknown_keys, lookup
from feedloom.operators.validation import validate_feed
from feedloom.reports import listings
from feedloom.schemas import FILE_TABLES
from feedloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    get_shuffle_bytes_written,
)

QUERIES = discover_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "feedloom.reports.queries"
]
ROWS = 60_000

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and a third have a null key."""
    bucket = col("id") % 3
    return spark.range(ROWS).withColumn(
        "key", when(bucket == 0, 1).when(bucket == 1, col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_balanced_and_matches_unsalted_join(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(1, ROWS, 2).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup(skewed, lookup_df, "key", how, row_id="id")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.3
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_filters_large_table_before_shuffle(spark, how):
    batch_df = spark.range(100).withColumn("key", nullif(col("id") % 7, lit(3)))
    lookup_df = spark.range(1, ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = lookup(batch_df, lookup_df, "key", how, row_id="id")
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
        assert_same_rows(joined_df, collect_rows(batch_df.join(lookup_df, "key", how)))


def test_small_batch_is_deduplicated_without_shuffling_stored_reviews(spark):
    stored_df = spark.range(ROWS).selectExpr(
        "id review_id", "id % 7 customer_id", "'Web' source", "'É' || id comments"
    )
    rows = [
        (1, 0, "web", "e7"),
        (2, 1, "web", "e7"),
        (3, 1, "web", "E7"),
        (4, 0, "survey", "e7"),
    ]
    batch_df = create_df(
        spark,
        "staged_id bigint, customer_id bigint, source string, comments string",
        rows,
    )
    deduped_df = dedupe_reviews(batch_df, get_review_keys(stored_df), ["staged_id"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(deduped_df)
    assert_same_rows(deduped_df, rows[1::2])
    expected = [(1, "stored", 7), (2, "new", None), (3, "repeat", 2), (4, "new", None)]
    assert_same_rows(classify_staged(batch_df, stored_df).drop("source"), expected)


def test_unknown_key_flags_match_with_and_without_broadcast(spark, request, skewed):
    lookup_df = spark.range(2, ROWS, 2).toDF("key")
    expected = collect_rows(
        flag_unknown_keys(skewed, lookup_df, "key", "unknown", row_id="id")
    )
    assert all(
        is_unknown == (key is not None and key % 2 == 1)
        for key, _, is_unknown in expected
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        flag_unknown_keys(skewed, lookup_df, "key", "unknown", row_id="id"), expected
    )


def test_sort_by_rating_spreads_ties_across_partitions(spark, as_if_large):
    reviews_df = spark.range(ROWS).selectExpr(
        "id review_id", "id customer_id", "1 rating", "'' comments", "'' source"
    )
    customers_df = spark.range(ROWS).selectExpr("id customer_id", "'' name", "'' email")
    assert (
        get_max_partition_fraction(listings.negative_feedback(reviews_df, customers_df))
        < 0.3
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_need_no_broadcast_cross_join_or_row_wise_udf(
    spark, as_if_large, sample_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    ["top_products", "region_engagement", "category_monthly_trend", "orphaned_reviews"],
)
def test_reports_aggregate_before_join_and_prune_comments_column(
    spark, as_if_large, sample_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir), "simple")
    assert "comments" not in plan
    assert "partial_count" in plan[plan.index("Join") :]


def test_rating_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "LessThanOrEqual(rating,2)" in get_query_plan(
        QUERIES["negative_feedback"](spark, sample_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["top_products"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["top_products_per_category"](spark, sample_dir)
    )


@pytest.mark.parametrize("source", FILE_TABLES)
def test_feed_validation_parses_once_and_stays_under_jit_limit(
    spark, sample_dir, source
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rejects_df = validate_feed(
            source, read_table(spark, sample_dir, FILE_TABLES[source])
        ).filter("reasons != ''")
        assert get_query_plan(rejects_df, "simple").count("MapInArrow") == (
            0 if source == "survey" else 1
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)", get_query_plan(rejects_df, "codegen")
        )
    assert all(0 < int(size) < HUGE_METHOD_LIMIT for size in method_sizes)


def test_integration_joins_reviews_to_customers_once(
    spark, as_if_large, awkward_dir, monkeypatch
):
    join_keys = []
    monkeypatch.setattr(
        listings,
        "lookup",
        lambda *args, **kw: join_keys.append(args[2]) or lookup(*args, **kw),
    )
    result_df = QUERIES["integrate_staged_feedback"](spark, awkward_dir)
    assert collect_rows(result_df)
    assert get_shuffle_bytes_written(result_df) == 0
    assert join_keys == ["customer_id"]


@pytest.mark.parametrize(
    "listing", [listings.reviews_with_customers, listings.negative_feedback]
)
def test_listing_returns_same_rows_for_prejoined_input(
    spark, as_if_large, awkward_dir, listing
):
    reviews_df, customers_df = (
        read_table(spark, awkward_dir, name) for name in ("reviews", "customers")
    )
    joined_df = listings.attach_customers(reviews_df, customers_df)
    assert (
        collect_rows(listing(joined_df, customers_df))
        == collect_rows(listing(reviews_df, customers_df))
        != []
    )
