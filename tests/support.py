"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.schemas import TABLE_SCHEMAS
from feedloom.sources.store import Store

LOAD_DATE = date(2024, 6, 15)
FILE_MODIFIED_AT = datetime(2024, 6, 1, 12, tzinfo=UTC)
SURVEY_HEADER = "customer_id,name,email,region,rating,comments,review_date"

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Datasets used to test queries, mapped to their Spark config overrides.
DATA_SETS = {"sample": {}, "awkward": LARGE_DATA_CONF, "empty": {}}


def assert_declared_columns(query_name: str, df: DataFrame) -> None:
    """A ready-made query has the column names and types that ``result_columns.txt`` lists for it."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected_schema = StructType.fromDDL(
        dict(line.split(": ") for line in lines)[query_name]
    )
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame using a declared table's name or a DDL schema. Missing trailing values become null."""
    struct = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def build_file_rows(*texts: str, first_id: int = 1) -> list[tuple]:
    return [
        (file_id, f"file-{file_id}", FILE_MODIFIED_AT, text)
        for file_id, text in enumerate(texts, first_id)
    ]


def files(spark: SparkSession, *texts: str) -> DataFrame:
    """Create a file table with one row per text and file IDs starting at 1."""
    return create_df(spark, "survey_files", build_file_rows(*texts))


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table], rows), path)


def read_rows(folder: str, table: str) -> list[tuple]:
    """Read a Parquet table and return its rows sorted by the first column."""
    arrow_table = pq.read_table(
        f"{folder}/{table}.parquet", columns=TABLE_SCHEMAS[table].names
    )
    return sorted(
        (tuple(row.values()) for row in arrow_table.to_pylist()), key=lambda row: row[0]
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def create_store(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> Store:
    """Create a store under ``folder``, seeded with the given rows."""
    store = Store(spark, str(folder / "store"))
    with store.change() as transaction:
        for name, rows in tables.items():
            write_rows(folder / "given" / f"{name}.parquet", name, rows)
            transaction.attach(name, str(folder / "given" / f"{name}.parquet"))
    return store


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, ignoring order."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(map(tuple, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_shuffle_bytes_written(df: DataFrame) -> int:
    """Sum the shuffle bytes written by Exchange nodes in the executed plan. Collect ``df`` before calling."""
    total_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        stack += map(children.apply, range(children.size()))
    return total_bytes
