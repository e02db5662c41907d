"""Tests that approximate reports stay within their stated error bounds."""

import math
from collections import Counter

from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    split,
    sqrt,
    to_date,
    translate,
)

from feedloom.reports import estimates, queries
from tests.support import collect_rows, fetch_sql_rows


def test_approx_duplicate_audit_within_error_bounds(spark, data_dir):
    sql = "SELECT source, count(*), count(DISTINCT (customer_id, strip_accents(lower(comments)))) FROM reviews"
    expected = {
        source: counts
        for source, *counts in fetch_sql_rows(data_dir, f"{sql} GROUP BY source")
    }
    actual = collect_rows(queries.approx_duplicate_audit(spark, data_dir))
    assert len(actual) == len(expected)
    for source, total, distinct, duplicates in actual:
        assert (total, duplicates) == (expected[source][0], total - distinct)
        assert 1 <= distinct <= total
        assert abs(distinct - expected[source][1]) <= max(3, 0.02 * expected[source][1])


def test_approx_region_reviewers_matches_exact_counts(spark, data_dir):
    sql = """
        SELECT region, period, count(*), count(DISTINCT customer_id) FROM (
            SELECT *, unnest([strftime(review_date, '%Y-%m'), strftime(review_date, '%Y'), 'all']) AS period
            FROM reviews JOIN customers USING (customer_id) WHERE review_date IS NOT NULL
        ) GROUP BY ALL
    """
    # Every group is below the sketch capacity, so the counts are exact.
    assert Counter(
        collect_rows(queries.approx_region_reviewers(spark, data_dir))
    ) == Counter(fetch_sql_rows(data_dir, sql))


def test_approx_engagement_quantiles_within_error_bounds(spark, data_dir):
    sql = """
        SELECT region, list(written ORDER BY written) FROM (
            SELECT region, count(review_id) AS written
            FROM customers LEFT JOIN reviews USING (customer_id) GROUP BY customer_id, region
        ) GROUP BY region
    """
    review_counts = dict(fetch_sql_rows(data_dir, sql))
    actual = collect_rows(queries.approx_engagement_quantiles(spark, data_dir))
    assert len(actual) == len(review_counts)
    for region, size, *quantiles in actual:
        assert size == len(review_counts[region])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * size)
            max_rank = math.ceil((probability + 0.005) * size)
            assert value in review_counts[region][max(min_rank, 1) - 1 : max_rank]


def assert_frequent_words(approx: dict, exact: dict) -> None:
    total = sum(exact.values())
    assert {word for word, count in exact.items() if count >= 0.005 * total} <= set(
        approx
    )
    assert all(
        exact[word] >= 0.004 * total
        and abs(approx[word] - exact[word]) <= 0.001 * total
        for word in approx
    )


def test_approx_complaint_words_within_error_bounds(spark, data_dir):
    words_sql = r"SELECT unnest(regexp_extract_all(lower(comments), '\pL{4,}')) AS word FROM reviews WHERE rating <= 2"
    expected = dict(
        fetch_sql_rows(
            data_dir, f"SELECT word, count(*) FROM ({words_sql}) GROUP BY word"
        )
    )
    assert_frequent_words(
        dict(collect_rows(queries.approx_complaint_words(spark, data_dir))), expected
    )


def test_sketches_over_capacity_stay_within_error_bounds(spark, as_if_large):
    def encode_as_word(number):
        return concat(
            lit("word"), translate(number.cast("string"), "0123456789", "abcdefghij")
        )

    row_id, num_customers = col("id"), 150_000
    reviews = spark.range(2 * num_customers).select(
        (row_id % num_customers).alias("customer_id"),
        lit(1).alias("rating"),
        concat_ws(
            " ",
            encode_as_word(row_id % num_customers),
            encode_as_word(floor(sqrt(row_id % 10_000))),
        ).alias("comments"),
        to_date(lit("2024-01-01")).alias("review_date"),
        lit("web").alias("source"),
    )
    assert (
        abs(
            estimates.approx_duplicate_audit(reviews).first().distinct_estimate
            - num_customers
        )
        < 0.02 * num_customers
    )

    customers = spark.range(num_customers).select(
        row_id.alias("customer_id"), lit("North").alias("region")
    )
    baseline, with_duplicates = (
        set(collect_rows(estimates.approx_region_reviewers(df, customers), "reviewers"))
        for df in (reviews, reviews.union(reviews).repartition(3))
    )
    assert baseline == with_duplicates
    assert all(
        abs(estimate - num_customers) < 0.05 * num_customers for (estimate,) in baseline
    )

    expected = dict(
        collect_rows(
            reviews.select(explode(split("comments", " "))).groupBy("col").count()
        )
    )
    assert_frequent_words(
        dict(collect_rows(estimates.approx_complaint_words(reviews))), expected
    )
