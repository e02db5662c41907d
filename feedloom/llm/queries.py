"""Queries that run each operator on a full table, given a Spark session and a directory of Parquet tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    sha1,
    sha2,
    size,
    transform,
    trim,
)

from feedloom.execution import new_scratch_path, repartition_if_small, union_all
from feedloom.llm.corpus import ASCII_WHITESPACE, read_corpus, checkpoint_to_parquet
from feedloom.llm.decontamination import mark_contamination
from feedloom.llm.exact_dedup import mark_exact_duplicates
from feedloom.llm.jaccard_join import near_duplicate_groups
from feedloom.llm.language_id import (
    extract_declared_language,
    extract_host,
    identify_languages,
)
from feedloom.llm.language_model import train_language_model
from feedloom.llm.license_scan import scan_licenses
from feedloom.llm.main_text import extract_main_text
from feedloom.llm.mixing import assign_cyclic_weights, plan_mixture
from feedloom.llm.secret_scan import SECRET_KINDS, scan_secrets
from feedloom.llm.substring_dedup import remove_repeated_passages
from feedloom.llm.warc import read_warc, resolve_revisits, write_warc


def get_equivalent_sql(query_name: str) -> str:
    """Return the independent DuckDB reference SQL for a query. Only queries expressible in SQL have one."""
    return (
        files("feedloom.llm")
        .joinpath(f"sql/{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "pages"), "page_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC in the shared scratch directory, read them back, and summarize each record.

    Rows with the same id, url and html are deduplicated to one page.
    """
    archive_path = new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_path)
    with_payload_stats = read_warc(spark, archive_path).withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha1("payload"),
        }
    )
    records = checkpoint_to_parquet(
        with_payload_stats.drop("payload", "url").distinct()
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, counts by kind, and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, SECRET_KINDS[:-1]),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != "random")),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings("random"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the document retained from it."""
    marked = mark_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    normalized = trim(
        regexp_replace(
            "text", f"[{ASCII_WHITESPACE}]{{2,}}|[{ASCII_WHITESPACE.lstrip(' ')}]", " "
        )
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of the five-word shingles of any benchmark item."""
    return mark_contamination(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mixture of 150% of the corpus, with cyclic weights 5, 2, 1."""
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mixture(docs, assign_cyclic_weights(docs)).per_document()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page article. Each row has a ``doc_id`` or a ``page_id``.

    Document labels are used to train the model but not at inference. Pages provide hints from
    their markup and URL, and a document's source is used as its host.
    """
    docs = _read_documents(spark, data_dir)
    hints = {"host": extract_host("url"), "declared": extract_declared_language("html")}
    articles = checkpoint_to_parquet(
        extract_main_text(_read_pages(spark, data_dir).withColumns(hints)).drop(
            "url", "html"
        )
    )
    return identify_languages(
        union_all(
            [docs.select("doc_id", "text", col("source").alias("host")), articles]
        ),
        train_language_model(docs),
        {name: col(name) for name in ("doc_id", "page_id")},
        host=col("host"),
        declared=col("declared"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text as a single line."""
    articles = extract_main_text(_read_pages(spark, data_dir), separator=" ")
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license family mentions, all its labels, and the highest confidence."""

    def format_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections["label"])), ",")

    detections = col("licenses.detections")
    family_detections = F.filter(
        detections, lambda detection: detection["evidence"] == "family"
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "licenses.n_words",
        size(family_detections).cast("bigint").alias("n_base"),
        array_min(family_detections["first_word"]).alias("first_word"),
        array_max(family_detections["first_word"]).alias("last_word"),
        format_labels(family_detections).alias("base_labels"),
        format_labels(detections).alias("labels"),
        coalesce(array_max(detections["confidence"]), lit(0.0)).alias("score"),
    )
