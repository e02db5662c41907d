"""Entry points for running the batch jobs on a directory of Parquet tables.

Each call creates a store in the shared directory, initialized from the tables in ``data_dir`` without
copying or modifying them, runs the job on it, and returns the job's output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from feedloom.execution import new_scratch_path, union_all
from feedloom.operators import validation
from feedloom.operators.customers import CUSTOMER_FIELDS
from feedloom.operators.duplicates import classify_staged, get_review_keys
from feedloom.operators.staging import REVIEW_FIELDS, build_staged_reviews
from feedloom.operators.validation import RECORD_ID_COLUMNS
from feedloom.plans import (
    engagement,
    imports,
    integration,
    maintenance,
    publishing,
    recovery,
    repair,
    retries,
    setup,
    summaries,
)
from feedloom.schemas import (
    CORE_TABLES,
    DEFAULT_LOAD_DATE,
    EXTERNAL,
    FILE_TABLES,
    PRIMARY_KEYS,
    SOURCES,
    STAGING_TABLES,
    SURVEY,
    WEB,
)
from feedloom.sources.store import Store
from feedloom.sources.survey_csv import SURVEY_FIELDS
from feedloom.sources.tables import read_feeds, read_staging, read_table

_REVIEW_VALUE_COLUMNS = tuple(field for field in REVIEW_FIELDS if field != "source")


def _count_table_rows(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    return union_all(
        df.agg(
            lit(name).alias(name_column),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )


def create_feedback_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store seeded with products and list its tables. Setup runs twice to exercise idempotency."""
    store = Store.over(spark, data_dir)
    for _ in range(2):
        setup.create_feedback_store(store, read_table(spark, data_dir, "products"))
    snapshot = store.snapshot()
    return _count_table_rows(
        {name: snapshot.read(name) for name in snapshot.tables}, "table_name"
    )


def ingest_strict(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run the validated import of all three feeds, and return the inserted reviews."""
    store = Store.over(spark, data_dir, *CORE_TABLES)
    result = imports.ingest_strict(store, read_feeds(spark, data_dir), load_date)
    return result.reviews.select("review_id", *REVIEW_FIELDS)


def ingest_lenient(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run the lenient import of all three feeds, and return the inserted reviews with file and record ids."""
    store = Store.over(spark, data_dir, *CORE_TABLES)
    result = imports.ingest_lenient(store, read_feeds(spark, data_dir), load_date)
    return result.reviews.select("source", *RECORD_ID_COLUMNS, *_REVIEW_VALUE_COLUMNS)


def ingest_resume(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Interrupt a validated import during the web feed, restart it, and count inserted rows per source."""
    store = Store.over(spark, data_dir, *CORE_TABLES)
    start_snapshot = store.snapshot()
    recovery.simulate_restart(store, read_feeds(spark, data_dir), load_date)
    end_snapshot = store.snapshot()

    def get_inserted_ids(table: str, source: str, id_column: str) -> DataFrame:
        return end_snapshot.written_since(start_snapshot, table).select(
            lit(source).alias("source"), id_column
        )

    inserts = [
        spark.range(1).select(explode(lit(list(SOURCES))).alias("source")),
        end_snapshot.written_since(start_snapshot, "reviews").select(
            "source", "review_id", "rating"
        ),
        get_inserted_ids("customers", SURVEY, "customer_id"),
        *(
            get_inserted_ids(STAGING_TABLES[source], source, "id")
            for source in (WEB, EXTERNAL)
        ),
    ]
    return (
        union_all(inserts)
        .groupBy("source")
        .agg(
            count("review_id").alias("reviews_added"),
            F.min("review_id").alias("first_review_id"),
            F.max("review_id").alias("last_review_id"),
            coalesce(F.sum("rating"), lit(0)).alias("rating_sum"),
            count("customer_id").alias("customers_added"),
            count("id").alias("staging_rows"),
        )
    )


def _import_feed(
    spark: SparkSession, data_dir: str, source: str, load_date: date
) -> tuple[Store, DataFrame]:
    store = Store.over(spark, data_dir, "customers", "reviews")
    result = imports.import_feed(
        store, source, read_table(spark, data_dir, FILE_TABLES[source]), load_date
    )
    return store, result.reviews.select(*RECORD_ID_COLUMNS, *REVIEW_FIELDS)


def load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the survey files, and return the inserted reviews with file and record ids."""
    _, inserted = _import_feed(spark, data_dir, SURVEY, DEFAULT_LOAD_DATE)
    return inserted


def load_web(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Import the web files, and return the inserted reviews with file and record ids."""
    _, inserted = _import_feed(spark, data_dir, WEB, load_date)
    return inserted


def load_external(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Import the external files, and return the inserted reviews with file and record ids."""
    _, inserted = _import_feed(spark, data_dir, EXTERNAL, load_date)
    return inserted


def retry_rejected_records(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Import web and external files before the survey, then retry records rejected for an unknown customer."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    with store.change() as change:
        imports.load_feeds(
            change, read_feeds(spark, data_dir, WEB, EXTERNAL), load_date, hold=True
        )
    imports.import_feed(
        store, SURVEY, read_table(spark, data_dir, FILE_TABLES[SURVEY]), load_date
    )
    return retries.retry_held_records(store, load_date)


def archive_web_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the web files, and return the archived payloads of the inserted reviews."""
    store, _ = _import_feed(spark, data_dir, WEB, DEFAULT_LOAD_DATE)
    return store.read(STAGING_TABLES[WEB])


def stage_external_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the external files, and return the staging copies of the inserted reviews."""
    store, _ = _import_feed(spark, data_dir, EXTERNAL, DEFAULT_LOAD_DATE)
    return store.read(STAGING_TABLES[EXTERNAL])


def import_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the read, inserted, rejected and duplicate counts per source for a validated import."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    return imports.preview_import(store, read_feeds(spark, data_dir), DEFAULT_LOAD_DATE)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log row counts, orphans, possible duplicates and the labelled rating distribution."""
    with Store.over(spark, data_dir, *CORE_TABLES).change() as change:
        return imports.log_summary(
            change, get_review_keys(change.read("reviews")).distinct()
        )


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the survey files by column position into the typed staging table, without validation."""
    files = read_table(spark, data_dir, "survey_files")
    return imports.stage_survey_files(Store.over(spark, data_dir), files).select(
        *RECORD_ID_COLUMNS, *SURVEY_FIELDS
    )


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the files that an import must skip entirely, with the reason for each."""
    records = validation.validate_feeds(read_feeds(spark, data_dir))
    with Store.over(spark, data_dir).change() as change:
        rejects = change.log("rejects", validation.skipped_files(records))
    renamed = rejects.withColumnsRenamed(
        {"reasons": "reason", "context": "missing_columns"}
    )
    return renamed.select("source", "file_id", "file_name", "reason", "missing_columns")


def _log_rejects(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    records = validation.validate_feeds(read_feeds(spark, data_dir, *sources))
    if sources != (SURVEY,):
        records = validation.check_customer_exists(
            records, read_table(spark, data_dir, "customers")
        )
    with Store.over(spark, data_dir).change() as change:
        return change.log("rejects", validation.rejected_records(records))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all three feeds against the stored customers, and log every skipped file and rejected record."""
    return _log_rejects(spark, data_dir, *SOURCES)


def survey_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected survey row with all rejection reasons."""
    rejects = _log_rejects(spark, data_dir, SURVEY)
    return rejects.filter(validation.is_record()).select(
        *RECORD_ID_COLUMNS, "reasons", "context"
    )


def web_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected web record with all its reasons, unknown customers included."""
    rejects = _log_rejects(spark, data_dir, WEB)
    return rejects.filter(validation.is_record()).select(
        *RECORD_ID_COLUMNS, "reasons", "context"
    )


def external_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected external review with all its reasons, unknown customers included."""
    return (
        _log_rejects(spark, data_dir, EXTERNAL)
        .filter(validation.is_record())
        .select(*RECORD_ID_COLUMNS, "reasons")
    )


def files_to_region_engagement(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Import the three feeds, clean the tables and report engagement per region."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    return engagement.files_to_region_engagement(
        store, read_feeds(spark, data_dir), load_date
    )


def insert_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged survey customers, keeping the first of any duplicates, and return all customers."""
    store = Store.over(spark, data_dir, "customers")
    with store.change() as change:
        integration.add_customers(change, read_table(spark, data_dir, "temp_survey"))
    return (
        store.snapshot()
        .read("customers", lineage=True)
        .select(*CUSTOMER_FIELDS, "added_by")
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged survey customers on id or email, and return all customers with their merge outcome."""
    with Store.over(spark, data_dir, "customers").change() as change:
        merged = integration.build_merged_customers(
            change, read_table(spark, data_dir, "temp_survey")
        )
        return change.replace("customers", merged)


def dedupe_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged survey and external reviews as new, already stored or duplicate, and identify the original."""
    staged = build_staged_reviews(
        read_staging(spark, data_dir, SURVEY, EXTERNAL), DEFAULT_LOAD_DATE
    )
    return classify_staged(staged, read_table(spark, data_dir, "reviews"))


def _select_with_staged_ratings(promoted: DataFrame, id_column: str) -> DataFrame:
    rating_columns = {"rating": col("staged_rating"), "stored_rating": col("rating")}
    return promoted.withColumns(rating_columns).select(
        id_column, *REVIEW_FIELDS, "stored_rating"
    )


def promote_survey_and_external(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Promote every staged survey and external row to a review, assigning ids after the existing ones."""
    store = Store.over(spark, data_dir, "reviews")
    staging = read_staging(spark, data_dir, SURVEY, EXTERNAL)
    return _select_with_staged_ratings(
        integration.promote_staged(store, staging, load_date), "review_id"
    )


def promote_web(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Promote staged payloads to reviews, skipping customers who already have a web review."""
    store = Store.over(spark, data_dir, "reviews")
    payloads = read_table(spark, data_dir, "raw_web_feedback")
    return _select_with_staged_ratings(
        integration.promote_web(store, payloads, load_date), "staged_id"
    )


def integrate_all_sources(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Insert new survey customers, then every staged web and external row, and return the inserted reviews."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    result = integration.integrate_all_sources(
        store, read_staging(spark, data_dir), load_date
    )
    return result.reviews.select("source", "staged_id", *_REVIEW_VALUE_COLUMNS)


def integrate_staged_feedback(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run the full staging table integration, and return every review with its origin and customer details."""
    store = Store.over(spark, data_dir, *CORE_TABLES)
    result = integration.integrate_staged_feedback(
        store, read_staging(spark, data_dir), load_date
    )
    return result.all_reviews.select(
        coalesce("origin", lit("reviews")).alias("origin"),
        coalesce("staged_id", "review_id").alias("origin_id"),
        *REVIEW_FIELDS,
        "customer_name",
        "region",
    )


def fill_unknown_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the customers table, filling missing regions with ``Unknown``."""
    store = Store.over(spark, data_dir, "customers")
    maintenance.clean_tables(store, "customers")
    return store.read("customers")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the reviews table, clamping ratings to the valid range and trimming spaces from comments."""
    store = Store.over(spark, data_dir, "reviews")
    maintenance.clean_tables(store, "reviews")
    return store.read("reviews")


def remove_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reviews table, keeping the first occurrence of each review."""
    store = Store.over(spark, data_dir, "reviews")
    maintenance.remove_duplicate_reviews(store)
    return store.read("reviews")


def repair_feedback_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair constraint violations in the core tables, and return each row's outcome."""
    return repair.repair_store(Store.over(spark, data_dir, *CORE_TABLES))


def unify_categories_and_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize category and source spellings, and return the union of the reports grouped by them."""
    reports = maintenance.unify_categories_and_sources(
        Store.over(spark, data_dir, "products", "reviews")
    )
    renames = {"category": "label", "source": "label", "total_reviews": "review_count"}
    combined = union_all(
        report.withColumnsRenamed(renames).withColumn("report", lit(name))
        for name, report in reports.items()
    )
    return combined.select(
        "report",
        "label",
        "month",
        "review_count",
        "avg_rating",
        "satisfaction_rate_pct",
        "total_complaint_mentions",
    )


def _list_parent_and_review_ids(
    store: Store, parent_table: str, parent_id_column: str
) -> DataFrame:
    """List every parent table row and review with its current value of the parent key."""
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(name, lineage=True).select(
            lit(name).alias("table_name"),
            col(id_column).alias("row_id"),
            PRIMARY_KEYS[parent_table],
        )
        for name, id_column in (
            (parent_table, parent_id_column),
            ("reviews", "review_id"),
        )
    )


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers and their reviews, and list the remaining rows."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    maintenance.delete_customers(
        store, read_table(spark, data_dir, "customer_requests")
    )
    return _list_parent_and_review_ids(store, "customers", "customer_id")


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested products, keeping their reviews, and list the remaining rows."""
    store = Store.over(spark, data_dir, "products", "reviews")
    maintenance.delete_products(store, read_table(spark, data_dir, "product_requests"))
    return _list_parent_and_review_ids(store, "products", "product_id")


def rekey_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer id changes in order, and list the final ``customer_id`` of each customer and review."""
    store = Store.over(spark, data_dir, "customers", "reviews")
    maintenance.rekey_customers(store, read_table(spark, data_dir, "customer_requests"))
    return _list_parent_and_review_ids(store, "customers", "previous_id")


def rekey_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply product id changes simultaneously, and list the final ``product_id`` of each product and review."""
    store = Store.over(spark, data_dir, "products", "reviews")
    maintenance.rekey_products(store, read_table(spark, data_dir, "product_requests"))
    return _list_parent_and_review_ids(store, "products", "previous_id")


def publish_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve analysis reports and the integrity audit, and return their row counts."""
    store = Store.over(spark, data_dir, *CORE_TABLES)
    report_tables = publishing.publish_analysis_reports(
        store, new_scratch_path(spark, "reports")
    )
    return _count_table_rows(report_tables, "report").drop("column_names")


def refresh_source_trend(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Aggregate reviews by month and source, then incrementally merge the staged survey and external batches.

    The survey batch is submitted twice to simulate a retry, but is counted only once.
    """
    store = Store.over(spark, data_dir)
    summaries.refresh_source_trend(
        store, "reviews", read_table(spark, data_dir, "reviews")
    )
    for source in (SURVEY, EXTERNAL, SURVEY):
        batch = build_staged_reviews(read_staging(spark, data_dir, source), load_date)
        summaries.refresh_source_trend(store, STAGING_TABLES[source], batch)
    return summaries.read_source_trend(store)
