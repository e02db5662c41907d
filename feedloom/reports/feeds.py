"""Data quality reports for the feeds, including rejection reasons and payload schema profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from feedloom.execution import union_all
from feedloom.functions.periods import utc_day
from feedloom.functions.ratings import percentage
from feedloom.functions.text import fingerprint
from feedloom.operators.validation import RULE_NAMES, is_record, is_rejected
from feedloom.sources.payloads import explode_payload_keys

HEALTH_COUNTS = ("files", "files_skipped", "records", "records_rejected")


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Return the failed record count, affected file count and failure rate per source and validation rule."""
    file_counts = (
        records.filter(is_record())
        .groupBy("source", "file_id")
        .agg(
            count("*").alias("all_records"),
            *(
                count_if(col("broken_rules").contains(rule)).alias(rule)
                for rule in RULE_NAMES
            ),
        )
    )
    rule_aggregates = (
        struct(
            lit(rule).alias("rule"),
            F.sum(rule).alias("records"),
            count_if(col(rule) > 0).alias("files"),
        )
        for rule in RULE_NAMES
    )
    source_counts = file_counts.groupBy("source").agg(
        F.sum("all_records").alias("all_records"),
        array(*rule_aggregates).alias("tallies"),
    )
    return (
        source_counts.select("source", inline("tallies"), "all_records")
        .filter(col("records") > 0)
        .withColumn("records_pct", percentage(col("records"), col("all_records")))
        .drop("all_records")
    )


def feed_health(records: DataFrame) -> DataFrame:
    """Count files, skipped files, records and rejected records per source and UTC date of ``written_at``."""
    file_counts = records.groupBy(
        "source", utc_day("written_at").alias("day"), "file_id"
    ).agg(
        count("skip_reason").alias("files_skipped"),
        count("record_number").alias("records"),
        count_if(is_rejected()).alias("records_rejected"),
    )
    return file_counts.groupBy("source", "day").agg(
        count("*").alias("files"),
        *(F.sum(column).alias(column) for column in HEALTH_COUNTS[1:]),
    )


def resent_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per group of identical files from a source. Shuffles fingerprints, not file contents."""
    files = union_all(
        feed.withColumn("source", lit(source)) for source, feed in feeds.items()
    )
    deliveries = (
        files.filter(col("file_text") != "")
        .groupBy("source", *fingerprint(col("file_text")))
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            count("*").alias("deliveries"),
        )
    )
    return deliveries.filter("deliveries > 1").select(
        "source", "first_file_id", "last_file_id", "deliveries"
    )


def payload_key_profile(raw_web_feedback: DataFrame) -> DataFrame:
    """Return the count and ID range of archived payloads for each top-level key and JSON type."""
    return (
        explode_payload_keys(raw_web_feedback)
        .groupBy("json_key", "json_type")
        .agg(
            count("*").alias("payloads"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
