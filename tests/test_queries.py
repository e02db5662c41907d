"""Compare every exact query with an independent SQL or row-by-row reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedloom.catalog import discover_queries
from feedloom.equivalents import get_equivalent_sql
from tests.expected import Expected
from tests.support import (
    DATA_SETS,
    assert_declared_columns,
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
)

QUERIES = discover_queries()
SQL = get_equivalent_sql()
REFERENCE_QUERY_NAMES = [name for name in vars(Expected) if not name.startswith("_")]

# These columns have no fixed wording or format; the reader and import tests cover them.
FREE_TEXT_COLUMNS = {
    "web_rejects": ["context"],
    "rejected_records": ["context", "detail"],
    "archive_web_payloads": ["payload"],
}


@pytest.fixture(scope="module", params=DATA_SETS)
def runs(request, spark):
    """Yield the data directory and a future of ``(columns, rows)`` for each selected query.

    Spark scheduling overhead dominates on tables this small, so queries run concurrently,
    each in its own session.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        session = spark.newSession()
        with settings(session, DATA_SETS[request.param]):
            result_df = QUERIES[name](session, data_dir)
            assert_declared_columns(name, result_df)
            result_df = result_df.drop(*FREE_TEXT_COLUMNS.get(name, []))
            return result_df.columns, collect_rows(result_df)

    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = [case["name"] for case in cases if case.get("runs") == request.param]
    pool = ThreadPoolExecutor(max_workers=6)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_equivalent_sql(runs, name):
    data_dir, futures = runs
    (columns, rows), expected = futures[name].result(), run_sql(data_dir, SQL[name])
    assert columns == expected.column_names
    assert_same_rows(rows, (row.values() for row in expected.to_pylist()))


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_query_matches_reference_implementation(runs, name):
    data_dir, futures = runs
    _, rows = futures[name].result()
    assert_same_rows(rows, getattr(Expected(data_dir), name)())


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*SQL, *REFERENCE_QUERY_NAMES})
)
def test_estimates_and_models_return_declared_columns(spark, empty_dir, name):
    assert_declared_columns(name, QUERIES[name](spark, empty_dir))


# Sort keys for each report; a "-" prefix means descending. Nulls sort as the lowest value.
SORT_ORDERS = {
    "top_products": "-avg_rating -total_reviews product_id",
    "top_performing_products": "-avg_rating",
    "v_top_rated_products": "-avg_rating",
    "product_ratings": "-avg_rating",
    "sentiment_by_product": "-avg_rating",
    "category_satisfaction": "-avg_rating",
    "region_engagement": "-avg_rating",
    "reviews_per_region": "-total_reviews",
    "complaints_by_category": "-total_complaint_mentions",
    "sentiment_summary": "-review_count",
    "monthly_trend": "month",
    "quarterly_trend": "year quarter",
    "monthly_trend_by_source": "month source",
    "reviews_with_customers": "-rating -review_date",
    "review_sentiment": "-rating",
    "complaint_reviews": "rating -review_date",
    "negative_feedback": "rating",
    "v_flagged_reviews": "rating",
    "rating_distribution": "rating",
    "rating_histogram": "rating",
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_report_is_sorted(spark, awkward_dir, name):
    actual = QUERIES[name](spark, awkward_dir).collect()
    expected = list(actual)
    for sort_key in reversed(SORT_ORDERS[name].split()):
        column = sort_key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key != column,
        )
    assert actual == expected
