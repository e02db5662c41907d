"""Produce sets of reports from one state of a store and save each as a table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from feedloom.execution import run_concurrently
from feedloom.plans.setup import register_views
from feedloom.reports import (
    audits,
    complaints,
    customers,
    listings,
    products,
    sentiment,
    trends,
)
from feedloom.sources.store import Change, Snapshot, Store

# Each report, with the tables that it takes after the reviews. It is saved under its function's name.
Reports = Mapping[Callable[..., DataFrame], tuple[str, ...]]

ANALYSIS_REPORTS: Reports = {
    products.top_products: ("products",),
    complaints.complaint_keyword_counts: (),
    complaints.complaints_by_category: ("products",),
    listings.complaint_reviews: ("customers", "products"),
    listings.review_sentiment: ("customers", "products"),
    sentiment.sentiment_summary: (),
    products.sentiment_by_product: ("products",),
    trends.monthly_trend: (),
    trends.quarterly_trend: (),
    trends.monthly_trend_by_source: (),
    products.category_satisfaction: ("products",),
    customers.region_engagement: ("customers",),
    audits.integrity_audit: ("customers", "products"),
}

INTEGRATION_REPORTS: Reports = {
    listings.reviews_with_customers: ("customers",),
    listings.negative_feedback: ("customers",),
    products.product_ratings: ("products",),
    customers.reviews_per_region: ("customers",),
    complaints.topic_keyword_counts: (),
    products.top_performing_products: ("products",),
}

LABEL_REPORTS: Reports = {
    complaints.complaints_by_category: ("products",),
    products.category_satisfaction: ("products",),
    trends.monthly_trend_by_source: (),
}


def write_reports(
    state: Snapshot,
    output: Change,
    reports: Reports,
    reviews_for: Mapping[Callable, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Replace each report's table in ``output`` with its result over ``state``; return them as written.

    ``reviews_for`` has the state's reviews in a form prepared for some of the reports.
    """

    def write(report: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        tables = (reviews_for or {}).get(report, state.read("reviews")), *map(
            state.read, reports[report]
        )
        return report.__name__, output.replace(report.__name__, report(*tables))

    return dict(
        run_concurrently(state.spark, *(partial(write, report) for report in reports))
    )


def publish_analysis_reports(store: Store, output_folder: str) -> dict[str, DataFrame]:
    """Save the twelve analysis reports and the integrity audit, and define ``v_analysis_full``.

    The output folder is a store of its own, so readers switch from the old results to the new ones
    all at once. Read them with ``Store(spark, output_folder).read(name)``.
    """
    with Store(store.spark, output_folder).change() as output:
        written = write_reports(store.snapshot(), output, ANALYSIS_REPORTS)
    register_views(store, "v_analysis_full")
    return written
