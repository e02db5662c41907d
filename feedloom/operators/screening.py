"""Classify each imported record as an insert, a reject or a duplicate."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from feedloom.execution import run_concurrently, materialize, union_all
from feedloom.operators.customers import insert_new_customers
from feedloom.operators.duplicates import dedupe_reviews
from feedloom.operators.joins import flag_unknown_keys, lookup
from feedloom.operators.staging import REVIEW_FIELDS, ProductMapping, conform_reviews
from feedloom.operators.validation import (
    RECORD_ID_COLUMNS,
    UNKNOWN_CUSTOMER,
    validate_feed,
    is_record,
    is_valid,
    reject_unknown_customers,
)
from feedloom.schemas import EXTERNAL, SOURCE_PRODUCTS, SURVEY, WEB


@dataclass(frozen=True)
class ScreeningResult:
    """Feed records before (``parsed``) and after (``decided``) the customer check, plus any new customers.

    ``new_customers`` is None if the survey is not among the feeds.
    """

    sources: tuple[str, ...]
    parsed: DataFrame
    decided: DataFrame
    new_customers: DataFrame | None


def _validate_customer_references(
    records: DataFrame,
    customers: DataFrame,
    new_customers: DataFrame | None,
    in_turn: bool,
) -> DataFrame:
    """Reject records whose customer is in neither ``customers`` nor ``new_customers``."""
    known_customers = (
        customers if new_customers is None else union_all([customers, new_customers])
    )
    flagged = flag_unknown_keys(
        records, known_customers, "customer_id", "unknown", row_id=RECORD_ID_COLUMNS
    )
    is_survey = col("source") == SURVEY
    is_unknown = col("unknown")
    if in_turn and new_customers is not None:
        insert_positions = new_customers.select(
            "customer_id", col("position").alias("added_at")
        )
        flagged = lookup(
            flagged,
            insert_positions,
            "customer_id",
            "left",
            row_id=RECORD_ID_COLUMNS,
            keys_like=records,
        )
        is_unknown |= is_survey & (struct(*RECORD_ID_COLUMNS) < col("added_at"))
    # An invalid survey record cannot insert its customer, so don't also report that customer as unknown.
    return reject_unknown_customers(
        flagged, is_unknown & (~is_survey | is_valid())
    ).select(*records.columns)


def screen_feeds(
    feeds: Mapping[str, DataFrame],
    customers: DataFrame,
    strict: bool = True,
    in_turn: bool = False,
) -> ScreeningResult:
    """Parse and validate each feed once, and identify new customers in the survey.

    With ``in_turn``, a survey record cannot reference a customer inserted by a later record, so
    the result does not depend on how the files are batched into imports.
    """
    # The survey's customers are on the critical path, so build its plan first to avoid contention with other feeds.
    survey = validate_feed(SURVEY, feeds[SURVEY], strict) if SURVEY in feeds else None

    def process_feed(source: str) -> tuple[DataFrame, DataFrame | None]:
        if source != SURVEY:
            return materialize(validate_feed(source, feeds[source], strict)), None
        validated = materialize(survey)
        candidates = validated.filter(is_valid()).withColumn(
            "position", struct(*RECORD_ID_COLUMNS)
        )
        return validated, insert_new_customers(candidates, customers)

    feed_results = run_concurrently(
        customers.sparkSession, *(partial(process_feed, source) for source in feeds)
    )
    parsed = union_all(validated for validated, _ in feed_results)
    new_customers = next(
        (added for _, added in feed_results if added is not None), None
    )
    screened = _validate_customer_references(parsed, customers, new_customers, in_turn)
    return ScreeningResult(tuple(feeds), parsed, screened, new_customers)


def build_new_reviews(
    screening: ScreeningResult,
    existing_keys: DataFrame,
    load_date: date,
    products: ProductMapping = SOURCE_PRODUCTS,
) -> DataFrame:
    """Convert valid records to deduplicated reviews, reading the existing keys once for all feeds.

    An expression in ``products`` may reference a record's fields and its ``file_name``.
    """
    payload = when(col("source") == WEB, col("context")).alias("payload")
    accepted = conform_reviews(
        screening.decided.filter(is_valid()), load_date, products
    )
    accepted = accepted.select(*RECORD_ID_COLUMNS, *REVIEW_FIELDS, payload)
    return dedupe_reviews(
        accepted, existing_keys, RECORD_ID_COLUMNS, keys_like=screening.parsed
    )


def get_retryable_records(screening: ScreeningResult) -> DataFrame:
    """Return the web and external records rejected only for an unknown customer."""
    retryable = screening.decided.filter(
        (col("source") != SURVEY) & (col("broken_rules") == UNKNOWN_CUSTOMER)
    )
    return retryable.select(
        "source",
        *RECORD_ID_COLUMNS,
        "customer_id",
        "rating",
        "comments",
        col("context").alias("payload")
    )


def import_stats(
    screening: ScreeningResult, rejects: DataFrame, added: DataFrame
) -> DataFrame:
    """Count the records read, inserted, rejected and skipped as duplicates for each source."""
    dfs_by_kind = {
        # Seed one row per source so that an empty feed still reports zero counts.
        "feed": screening.parsed.sparkSession.range(1).select(
            explode(lit(list(screening.sources)))
        ),
        "record": screening.parsed.filter(is_record()).select("source"),
        "reject": rejects.filter(is_record()).select("source"),
        "review": added.select("source"),
    }
    if screening.new_customers is not None:
        dfs_by_kind["customer"] = screening.new_customers.select(lit(SURVEY))
    tagged = union_all(
        df.toDF("source").withColumn("kind", lit(kind))
        for kind, df in dfs_by_kind.items()
    )
    record_count, reject_count, review_count, customer_count = (
        count_if(col("kind") == kind)
        for kind in ("record", "reject", "review", "customer")
    )
    return tagged.groupBy("source").agg(
        record_count.alias("total"),
        when(col("source") == SURVEY, customer_count).alias("customers_inserted"),
        review_count.alias("reviews_inserted"),
        reject_count.alias("skipped_validation"),
        (record_count - reject_count - review_count).alias("skipped_duplicate"),
    )


def archive_web_payloads(added: DataFrame) -> DataFrame:
    """Return the full JSON payload of each added web review, including unknown keys."""
    return added.filter(col("source") == WEB).select("review_id", "payload")


def stage_external_rows(added: DataFrame) -> DataFrame:
    """Return the typed staging columns of each added external review."""
    return added.filter(col("source") == EXTERNAL).select(
        "review_id", "customer_id", "rating", "comments"
    )
