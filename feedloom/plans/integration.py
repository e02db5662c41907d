"""Load the staging tables into customers and reviews.

Unlike imports, these jobs do not deduplicate: staged rows processed twice are inserted twice.
Only ``promote_web`` has a per-customer guard. Rows that cannot be inserted go to ``quarantine``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from feedloom.execution import run_concurrently, materialize, union_all
from feedloom.functions.ratings import clamp, is_valid_rating
from feedloom.operators.cleaning import (
    clean_reviews,
    fill_unknown_region,
    needs_cleaning,
)
from feedloom.operators.customers import insert_new_customers, upsert_customers
from feedloom.operators.joins import flag_unknown_keys
from feedloom.operators.numbering import assign_ids
from feedloom.operators.staging import (
    REVIEW_FIELDS,
    filter_first_time_web_customers,
    load_order,
    split_staged_customers,
    build_staged_reviews,
)
from feedloom.operators.validation import RATING_OUT_OF_RANGE, UNKNOWN_CUSTOMER
from feedloom.plans.history import highest_id
from feedloom.plans.imports import log_summary
from feedloom.plans.publishing import INTEGRATION_REPORTS, write_reports
from feedloom.plans.setup import register_views
from feedloom.reports.listings import (
    attach_customers,
    negative_feedback,
    reviews_with_customers,
)
from feedloom.schemas import EXTERNAL, SURVEY, WEB
from feedloom.sources.store import Change, Store

INTEGRATION_COMPLETE = "Integration complete"

_TINYINT_RANGE = (-128, 127)


@dataclass(frozen=True)
class IntegrationResult:
    """An integration's status and the reviews it added, with lineage to their staged rows.

    Jobs that write reports also set ``all_reviews``: every review after the load, with its lineage and customer.
    """

    status: str
    reviews: DataFrame
    all_reviews: DataFrame | None = None


def add_customers(change: Change, temp_survey: DataFrame) -> None:
    """Append new customers from staged survey rows, recording the source row's id in ``added_by``."""
    valid_rows, quarantined = split_staged_customers(temp_survey)

    def append_customers() -> None:
        added = insert_new_customers(valid_rows, change.read("customers"))
        change.append("customers", added.withColumnRenamed("position", "added_by"))

    run_concurrently(
        change.spark, append_customers, lambda: change.log("quarantine", quarantined)
    )


def build_merged_customers(change: Change, temp_survey: DataFrame) -> DataFrame:
    """Quarantine incomplete survey rows and return the customers with the valid rows upserted."""
    valid_rows, quarantined = split_staged_customers(temp_survey)
    merged, _ = run_concurrently(
        change.spark,
        lambda: upsert_customers(valid_rows, change.read("customers")),
        lambda: change.log("quarantine", quarantined),
    )
    return merged


def _quarantine_and_assign_ids(
    change: Change, staged: DataFrame, *reject_reasons: Column
) -> DataFrame:
    """Quarantine staged rows with a null customer id or a reject reason, and assign review ids to the rest.

    A rating that overflows TINYINT is clamped, with the original value kept in ``staged_rating``;
    each such review is logged in ``adjusted_ratings``.
    """
    reason = concat_ws(
        "; ", when(col("customer_id").isNull(), "no customer_id"), *reject_reasons
    )
    is_quarantined = col("reason") != ""
    validated = staged.withColumn("reason", reason).withColumn(
        "content", when(is_quarantined, col("content"))
    )
    # Sort quarantined rows last so that accepted rows get consecutive ids.
    sort_keys = [is_quarantined, load_order(), "staged_id"]
    numbered = assign_ids(
        validated, "review_id", sort_keys, highest_id(change, "reviews")
    )
    quarantined = numbered.filter(is_quarantined).select(
        "origin",
        col("staged_id").alias("origin_id"),
        lit("reviews").alias("target"),
        "reason",
        "content",
    )
    reviews = (
        numbered.filter(~is_quarantined)
        .select(
            "review_id",
            *REVIEW_FIELDS,
            "origin",
            "staged_id",
            col("rating").alias("staged_rating")
        )
        .withColumn("rating", clamp(col("rating"), *_TINYINT_RANGE))
    )
    adjusted = reviews.filter(col("rating") != col("staged_rating")).select(
        "review_id",
        "origin",
        "staged_id",
        "staged_rating",
        col("rating").alias("stored_rating"),
    )
    run_concurrently(
        change.spark,
        lambda: change.log("quarantine", quarantined),
        lambda: change.log("adjusted_ratings", adjusted),
    )
    return reviews


def _flag_unknown_customers(staged: DataFrame, change: Change) -> DataFrame:
    return flag_unknown_keys(
        staged, change.read("customers"), "customer_id", "unknown", row_id="staged_id"
    )


def _parse_payloads(raw_web_feedback: DataFrame, load_date: date) -> DataFrame:
    """Parse and materialize the JSON payloads, since the join and id assignment each read their input twice."""
    return materialize(build_staged_reviews({WEB: raw_web_feedback}, load_date))


def promote_staged(
    store: Store, staging: Mapping[str, DataFrame], load_date: date
) -> DataFrame:
    """Append and return a review for every staged row with a customer id, without further validation."""
    with store.change() as change:
        return change.append(
            "reviews",
            _quarantine_and_assign_ids(
                change, build_staged_reviews(staging, load_date)
            ),
        )


def promote_web(
    store: Store, raw_web_feedback: DataFrame, load_date: date
) -> DataFrame:
    """Promote staged payloads for customers with no existing web review, and return the added reviews."""
    with store.change() as change:
        staged = _parse_payloads(raw_web_feedback, load_date)
        first_time_reviews = filter_first_time_web_customers(
            staged, change.read("reviews")
        )
        return change.append(
            "reviews", _quarantine_and_assign_ids(change, first_time_reviews)
        )


def _complete_integration(change: Change, added: DataFrame) -> IntegrationResult:
    status = added.agg(
        lit(INTEGRATION_COMPLETE).alias("status"), count("*").alias("reviews_added")
    )
    change.log("integration_log", status)
    return IntegrationResult(INTEGRATION_COMPLETE, added)


def integrate_all_sources(
    store: Store, staging: Mapping[str, DataFrame], load_date: date
) -> IntegrationResult:
    """Insert the survey's new customers, but not its reviews, then promote all staged web and external rows.

    Rows with an unknown customer or an out-of-range rating are quarantined.
    """
    with store.change() as change:
        web, _ = run_concurrently(
            store.spark,
            lambda: _parse_payloads(staging[WEB], load_date),
            lambda: add_customers(change, staging[SURVEY]),
        )
        staged = union_all(
            [web, build_staged_reviews({EXTERNAL: staging[EXTERNAL]}, load_date)]
        )
        accepted = _quarantine_and_assign_ids(
            change,
            _flag_unknown_customers(staged, change),
            when(col("unknown"), UNKNOWN_CUSTOMER),
            when(~is_valid_rating(col("rating")), RATING_OUT_OF_RANGE),
        )
        return _complete_integration(change, change.append("reviews", accepted))


def integrate_staged_feedback(
    store: Store, staging: Mapping[str, DataFrame], load_date: date
) -> IntegrationResult:
    """Upsert customers, promote all three staging tables, clean the data, and write reports and an audit summary.

    Tables, reports and the summary are committed atomically, then three views are registered over the result.
    """
    with store.change() as change:

        def replace_customers() -> None:
            change.replace(
                "customers",
                fill_unknown_region(build_merged_customers(change, staging[SURVEY])),
            )

        def clean_existing_reviews() -> None:
            if not existing_reviews.filter(needs_cleaning()).isEmpty():
                change.replace("reviews", clean_reviews(existing_reviews))

        def write_integration_reports() -> DataFrame:
            joined = attach_customers(
                change.read("reviews", lineage=True), change.read("customers")
            )
            reviews_by_report = dict.fromkeys(
                (reviews_with_customers, negative_feedback), joined
            )
            write_reports(change, change, INTEGRATION_REPORTS, reviews_by_report)
            return joined

        existing_reviews = change.read("reviews", lineage=True)
        web, *_ = run_concurrently(
            store.spark,
            lambda: filter_first_time_web_customers(
                _parse_payloads(staging[WEB], load_date), existing_reviews
            ),
            clean_existing_reviews,
            replace_customers,
        )
        non_web = build_staged_reviews(
            {source: staging[source] for source in (SURVEY, EXTERNAL)}, load_date
        )
        staged = _flag_unknown_customers(union_all([non_web, web]), change)
        accepted = _quarantine_and_assign_ids(
            change, staged, when(col("unknown"), UNKNOWN_CUSTOMER)
        )
        added = change.append("reviews", clean_reviews(accepted))
        result, all_reviews, _ = run_concurrently(
            store.spark,
            lambda: _complete_integration(change, added),
            write_integration_reports,
            lambda: log_summary(change),
        )
    register_views(
        store, "v_full_feedback", "v_top_rated_products", "v_flagged_reviews"
    )
    return replace(result, all_reviews=all_reviews)
