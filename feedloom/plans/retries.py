"""Retry records held by an import once their late-arriving customers have been loaded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedloom.execution import run_concurrently, materialize
from feedloom.operators.duplicates import dedupe_reviews
from feedloom.operators.joins import flag_unknown_keys
from feedloom.operators.numbering import assign_ids
from feedloom.operators.staging import conform_reviews, load_order
from feedloom.operators.validation import RECORD_ID_COLUMNS
from feedloom.plans.history import append_new_reviews, highest_id, read_review_keys
from feedloom.plans.imports import append_staging_copies
from feedloom.schemas import EXTERNAL, HELD_RECORDS_TABLE, WEB
from feedloom.sources.store import Store

# File ids are scoped to an import, so the key includes the import that held the record.
_HELD_RECORD_KEY = ("held_in", *RECORD_ID_COLUMNS)


def retry_held_records(store: Store, load_date: date) -> DataFrame:
    """Retry all held records without rereading their source files, and return each with its ``outcome``.

    A record is ``waiting`` if its customer is still unknown; only these records remain held. Every other
    record is either a ``duplicate`` or ``added`` as a review with a staging copy, as in a regular import.
    """
    with store.change() as change:
        held_records = change.read(HELD_RECORDS_TABLE)
        flagged = materialize(
            flag_unknown_keys(
                held_records,
                change.read("customers"),
                "customer_id",
                "unknown",
                row_id=_HELD_RECORD_KEY,
            )
        )
        conformed = conform_reviews(
            flagged.filter(~col("unknown")).drop("unknown"), load_date
        )
        deduped = dedupe_reviews(
            conformed, read_review_keys(change, (WEB, EXTERNAL)), _HELD_RECORD_KEY
        )
        new_reviews = assign_ids(
            deduped,
            "review_id",
            [load_order(), *_HELD_RECORD_KEY],
            highest_id(change, "reviews"),
        )

        outcome = (
            when(col("unknown"), "waiting")
            .when(col("review_id").isNull(), "duplicate")
            .otherwise("added")
        )
        retried = flagged.join(
            new_reviews.select("source", *_HELD_RECORD_KEY, "review_id"),
            ["source", *_HELD_RECORD_KEY],
            "left",
        ).select(
            "source",
            *RECORD_ID_COLUMNS,
            "customer_id",
            "rating",
            "comments",
            outcome.alias("outcome")
        )
        retry_log, *_ = run_concurrently(
            store.spark,
            lambda: change.log("retried_records", retried),
            lambda: change.replace(
                HELD_RECORDS_TABLE, flagged.filter("unknown").drop("unknown")
            ),
            lambda: append_new_reviews(change, new_reviews.drop("payload", "held_in")),
            lambda: append_staging_copies(change, WEB, new_reviews),
            lambda: append_staging_copies(change, EXTERNAL, new_reviews),
        )
        return retry_log
