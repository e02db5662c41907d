"""End-to-end tests for the built-in queries and the corpus pipeline."""

import duckdb
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from feedloom.llm import queries
from feedloom.llm.corpus import read_corpus, checkpoint_to_parquet
from tests.llm.corpus import (
    create_corpus_folder,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SCHEMAS = {
    queries.warc_round_trip: """page_id long, payload_bytes long, payload_digest string, record_type string,
        refers_to long, problem string""",
    queries.secret_findings: """doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string,
        spans string, n_random long""",
    queries.exact_copies: "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.near_duplicates: "doc_id long, n_shingles long, component_id long",
    queries.benchmark_leaks: "doc_id long, contaminated boolean, n_items long, containment double",
    queries.source_mixture: "doc_id long, size long, source_size long, target double, taken long, source string",
    queries.languages: """doc_id long, page_id long, language string, confidence double, accepted boolean,
        text_language string""",
    queries.page_articles: "page_id long, url string, text string, n_chars long",
    queries.license_findings: """doc_id long, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double""",
    corpus_pipeline.run: """doc_id long, text string, lang string, source string, n_chars long, shard int,
        epoch int, n_words long""",
}


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, create_corpus_folder(spark, tmp_path))
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(SCHEMAS[query]).simpleString()
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "benchmark_leaks"]
)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.get_equivalent_sql(name)).fetchall()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_each_stage_drops_only_expected_documents(spark, sample_dir):
    question = read_parquet_rows(sample_dir, "benchmark")[0][1]
    english_words = " ".join(
        row[1] for row in read_parquet_rows(sample_dir, "documents") if row[2] == "en"
    ).split()[::7]
    first, second, third, fourth = (
        " ".join(english_words[start : start + 200]) for start in range(0, 800, 200)
    )
    rows = [
        (1, first),
        (2, second),
        (2, second),
        (None, fourth),
        (3, None),
        (4, "1 2 3"),
        (5, first.replace(" ", "\n")),
    ]
    rows += [(6, second + " thanks"), (7, f"{third} {question}")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected_ids_by_stage = (
        [1, 2, 2, None, 5, 6, 7],
        [1, 2, None, 6, 7],
        [1, 2, None, 7],
        [1, 2, None],
    )
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        filtered_df = checkpoint_to_parquet(stage(spark, docs, sample_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(collect_rows(filtered_df, "doc_id"), zip(expected_ids))
        docs = filtered_df
    mixed_rows = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir), "doc_id", "n_words"
    )
    assert {doc_id for doc_id, _ in mixed_rows} == {1, 2, None} and sum(
        n_words for _, n_words in mixed_rows
    ) == 900


def test_pipeline_preserves_most_sample_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents")
    mixed_rows = set(
        collect_rows(corpus_pipeline.run(spark, sample_dir), *docs.columns)
    )
    assert mixed_rows < set(collect_rows(docs)) and len(mixed_rows) > 0.6 * docs.count()
