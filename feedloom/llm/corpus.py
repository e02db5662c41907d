"""Corpus table schemas and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce, wraps
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, regexp_count, struct, xxhash64

from feedloom.execution import materialize, materialize_with_cleanup
from feedloom.functions.text import null_to_empty
from feedloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

# Maximum number of document keys to broadcast, at about 100 bytes of memory each.
_MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ``ASCII_WHITESPACE``. Return 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes.

    By default Spark keeps them until garbage collection, so a multi-step job would need enough
    local disk for all its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the checkpoint directory, which survives executor loss."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def saved(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with _shuffle_cleanup(rows.sparkSession):
            return materialize_with_cleanup(
                rows.sparkSession, lambda: operator(rows, *args, **kwargs)
            )

    return wrapper


def wrap_in_struct(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_cols`` beside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies documents even when ``doc_id`` is null or not unique."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def broadcast_keys(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it is small enough, to avoid shuffling text."""
    return broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_aliases = {key: f"right_{key}" for key in join_keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def anti_join(
    docs: DataFrame, excluded_df: DataFrame, key_cols: dict[str, Column]
) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``excluded_df`` on ``key_cols``, preserving all columns."""
    return join_null_safe(
        wrap_in_struct(docs, **key_cols),
        excluded_df.select(*key_cols),
        list(key_cols),
        "left_anti",
    ).select("row.*")
