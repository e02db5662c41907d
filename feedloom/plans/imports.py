"""Import survey, web and external files into a store.

An import adds customers and reviews, keeps a staging copy of each added web and external record,
and logs rejects in ``rejects`` and counts in ``import_stats``. Reimporting a file inserts no duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from feedloom.execution import run_concurrently, materialize, union_all
from feedloom.operators.duplicates import get_review_keys
from feedloom.operators.joins import lookup
from feedloom.operators.numbering import assign_ids, with_offsets
from feedloom.operators.screening import (
    archive_web_payloads,
    import_stats,
    build_new_reviews,
    get_retryable_records,
    screen_feeds,
    stage_external_rows,
)
from feedloom.operators.staging import ProductMapping, load_order
from feedloom.operators.validation import RECORD_ID_COLUMNS, rejected_records
from feedloom.plans.history import (
    append_new_reviews,
    distinct_review_keys,
    highest_id,
    read_review_keys,
)
from feedloom.plans.setup import create_tables
from feedloom.reports.audits import load_summary
from feedloom.schemas import (
    EXTERNAL,
    HELD_RECORDS_TABLE,
    SOURCE_PRODUCTS,
    SOURCES,
    STAGING_TABLES,
    SURVEY,
    WEB,
)
from feedloom.sources.files import Files, as_file_table
from feedloom.sources.large_files import split_csv_files, split_json_lines
from feedloom.sources.store import Change, Store
from feedloom.sources.survey_csv import bulk_load_csv

_STAGING_BUILDERS = {WEB: archive_web_payloads, EXTERNAL: stage_external_rows}


@dataclass(frozen=True)
class ImportResult:
    """The rows written by an import. The added ``reviews`` include file and record lineage."""

    reviews: DataFrame
    rejects: DataFrame
    stats: DataFrame


def _to_file_tables(
    spark: SparkSession, feeds: Mapping[str, Files]
) -> dict[str, DataFrame]:
    return {source: as_file_table(spark, files) for source, files in feeds.items()}


def append_staging_copies(change: Change, source: str, added: DataFrame) -> None:
    """Append copies of a source's added reviews to its staging table.

    A source's review ids are consecutive, so offsetting them continues the staging table's id sequence.
    """
    table = STAGING_TABLES[source]
    copies = _STAGING_BUILDERS[source](added)
    row_offset = col("review_id") - copies.agg(F.min("review_id")).scalar()
    first_id = highest_id(change, table) + 1
    change.append(table, copies.withColumn("id", row_offset + first_id))


def log_summary(
    change: Change,
    distinct_keys: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Log and return a summary of the core tables, counting duplicates if ``distinct_keys`` is provided.

    Pass ``reviews`` to use in place of the reviews table while it is still being written.
    """
    reviews = change.read("reviews") if reviews is None else reviews
    summary = load_summary(
        reviews, change.read("customers"), change.read("products"), distinct_keys
    )
    return change.log("load_summary", summary)


def load_feeds(
    change: Change,
    feeds: Mapping[str, Files],
    load_date: date,
    *,
    strict: bool = True,
    in_turn: bool = False,
    products: ProductMapping = SOURCE_PRODUCTS,
    summarize: bool = False,
    hold: bool = False,
) -> ImportResult:
    """Import the given feeds as part of ``change``.

    ``strict`` and ``in_turn`` are passed to ``screen_feeds``. With ``summarize``, a post-load summary
    is logged, which counts duplicates only in strict mode. With ``hold``, records that are
    rejected only for an unknown customer are also saved for ``retry_held_records``.
    """
    create_tables(change)
    feeds, count_duplicates = _to_file_tables(change.spark, feeds), strict and summarize
    existing_reviews = change.read("reviews")
    screening, existing_keys, last_id = run_concurrently(
        change.spark,
        lambda: screen_feeds(feeds, change.read("customers"), strict, in_turn),
        lambda: (
            distinct_review_keys(change)
            if count_duplicates
            else read_review_keys(change, feeds)
        ),
        lambda: highest_id(change, "reviews"),
    )

    def build_reviews_with_ids() -> DataFrame:
        reviews = build_new_reviews(screening, existing_keys, load_date, products)
        return assign_ids(
            reviews, "review_id", [load_order(), *RECORD_ID_COLUMNS], last_id
        )

    def append_customers() -> None:
        if screening.new_customers is not None:
            change.append("customers", screening.new_customers.drop("position"))

    def log_rejects() -> DataFrame:
        if hold:
            change.append(
                HELD_RECORDS_TABLE,
                get_retryable_records(screening).withColumn(
                    "held_in", lit(change.version)
                ),
            )
        return change.log("rejects", rejected_records(screening.decided))

    added, _, rejects = run_concurrently(
        change.spark, build_reviews_with_ids, append_customers, log_rejects
    )

    def summarize_load() -> None:
        if summarize:
            keys = (
                existing_keys.unionByName(get_review_keys(added))
                if count_duplicates
                else None
            )
            log_summary(change, keys, union_all([existing_reviews, added]))

    written, stats, *_ = run_concurrently(
        change.spark,
        lambda: append_new_reviews(change, added.drop("payload")),
        lambda: change.log("import_stats", import_stats(screening, rejects, added)),
        summarize_load,
        *(
            partial(append_staging_copies, change, source, added)
            for source in feeds
            if source != SURVEY
        ),
    )
    return ImportResult(written, rejects, stats)


def import_feed(
    store: Store, source: str, files: Files, load_date: date
) -> ImportResult:
    """Validate and import one source's files."""
    with store.change() as change:
        return load_feeds(change, {source: files}, load_date)


def ingest_strict(
    store: Store,
    feeds: Mapping[str, Files],
    load_date: date,
    products: ProductMapping = SOURCE_PRODUCTS,
) -> ImportResult:
    """Validate and import all feeds and log a summary, in one atomic commit."""
    with store.change() as change:
        return load_feeds(change, feeds, load_date, products=products, summarize=True)


def ingest_lenient(
    store: Store,
    feeds: Mapping[str, Files],
    load_date: date,
    products: ProductMapping = SOURCE_PRODUCTS,
) -> ImportResult:
    """Import feeds, rejecting only records the tables cannot store. Malformed emails and blank text are allowed."""
    with store.change() as change:
        return load_feeds(
            change, feeds, load_date, strict=False, products=products, summarize=True
        )


def ingest_holding(
    store: Store, feeds: Mapping[str, Files], load_date: date
) -> ImportResult:
    """The validated import, which also holds the records of unknown customers for a later retry."""
    with store.change() as change:
        return load_feeds(change, feeds, load_date, summarize=True, hold=True)


def ingest_large_exports(
    store: Store, survey_csv: str, web_json_lines: str, load_date: date
) -> ImportResult:
    """Validate and import a CSV file and a JSON Lines file of any size, reading each in parallel splits.

    Every JSON line is a record, so a malformed or empty line is rejected without affecting the others.
    """
    with store.change() as change:
        survey, web = run_concurrently(
            store.spark,
            lambda: split_csv_files(store.spark, survey_csv),
            lambda: split_json_lines(
                store.spark, web_json_lines, skip_empty_lines=False
            ),
        )
        return load_feeds(change, {SURVEY: survey, WEB: web}, load_date)


def _fingerprint_feeds(feeds: Mapping[str, DataFrame]) -> str:
    """Compute a checksum over every file's source, id and text."""
    files = union_all(
        table.withColumn("source", lit(source)) for source, table in feeds.items()
    )
    file_hash = xxhash64("source", "file_id", "file_text").cast("decimal(20,0)")
    return str(files.agg(F.sum(file_hash)).first()[0])


def ingest_resumable(
    store: Store, feeds: Mapping[str, Files], load_date: date
) -> list[str]:
    """Validate and import feeds, committing each separately to minimize reprocessing after a restart.

    Each commit records a fingerprint of all input files, so a rerun on the same files skips
    completed feeds. The final tables match those from ``ingest_strict``, including ids.
    Returns the sources that this run loaded.
    """
    feeds = _to_file_tables(store.spark, feeds)
    fingerprint = _fingerprint_feeds(feeds)
    marks = store.snapshot().marks
    ordered_sources = sorted(feeds, key=SOURCES.index)
    pending = [
        source
        for source in ordered_sources
        if marks.get(f"delivery/{source}") != fingerprint
    ]
    for source in pending:
        with store.change() as change:
            load_feeds(
                change,
                {source: feeds[source]},
                load_date,
                summarize=source == pending[-1],
            )
            change.marks[f"delivery/{source}"] = fingerprint
    return pending


def preview_import(
    store: Store, feeds: Mapping[str, Files], load_date: date
) -> DataFrame:
    """Dry-run a strict import: log its counts, flagged as ``preview``, without modifying other tables."""
    with store.change() as change:
        screening = screen_feeds(
            _to_file_tables(store.spark, feeds), change.read("customers")
        )
        added = build_new_reviews(
            screening, get_review_keys(change.read("reviews"), feeds), load_date
        )
        stats = import_stats(screening, rejected_records(screening.decided), added)
        return change.log("import_stats", stats.withColumn("preview", lit(True))).drop(
            "preview"
        )


def stage_survey_files(store: Store, files: Files) -> DataFrame:
    """Bulk-load survey files without validation, overwriting ``temp_survey`` for the integration jobs."""
    with store.change() as change:
        records = materialize(bulk_load_csv(store.spark, files))
        offsets = with_offsets(
            records.groupBy("file_id").count(), "count", ["file_id"]
        ).drop("count")
        joined = lookup(records, offsets, "file_id", row_id="record_number")
        # Record numbers start at 2 in each file.
        staged = joined.withColumn("id", col("offset") + col("record_number") - 1).drop(
            "offset"
        )
        return change.replace(STAGING_TABLES[SURVEY], staged)
