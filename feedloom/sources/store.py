"""A transactional store of Parquet tables with atomic multi-table commits.

Spark writes every batch of rows to a new directory. A versioned manifest then lists the directories
that make up each table, and readers use the latest manifest. A job that fails midway therefore
commits nothing, and no table is ever overwritten while it is being read. Concurrency is optimistic:
if two jobs modify a store at the same time, the second to commit fails.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct
from pyspark.sql.types import StructType

from feedloom.execution import (
    estimate_size_bytes,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)
from feedloom.filesystem import FileSystem
from feedloom.schemas import COLUMN_DEFAULTS, CORE_TABLES, STORE_SCHEMAS
from feedloom.sources.tables import table_path

_COMPRESSION = "zstd"
_PART_PREFIX = "rows-"
_PUBLISH_LOCK = threading.Lock()

# Session config key holding the location of the store, if any, that backs the base views.
_VIEW_STORE_CONFIG_KEY = "feedloom.views.store"

# Pending upserts are merged into the base table once they exceed both this size and a quarter of the table's.
_MIN_MERGE_BYTES = 8 * 1024 * 1024


class WriteConflictError(Exception):
    """Another job committed to the store first. This transaction was not committed, so it is safe to retry."""


def register_base_views(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    store_location: str = "",
    names: Iterable[str] = CORE_TABLES,
) -> None:
    """Register the temp views ``feedback_customers``, ``feedback_products`` and ``feedback_reviews`` from ``read_table``.

    If ``store_location`` is given, the views are refreshed whenever this session commits to that store.
    """
    for name in names:
        read_table(name).createOrReplaceTempView(f"feedback_{name}")
    spark.conf.set(_VIEW_STORE_CONFIG_KEY, store_location)


def _get_upserts_table_name(name: str) -> str:
    return f"{name}_upserts"


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table's declared schema, if any. Extra columns are preserved for lineage."""
    if name not in STORE_SCHEMAS:
        return df
    schema = STORE_SCHEMAS[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    input_columns = df.columns
    values = {
        field: (
            col(field.name)
            if field.name in input_columns
            else lit(defaults.get(field.name))
        )
        for field in schema
    }
    return df.select(
        *(
            value.cast(field.dataType).alias(field.name)
            for field, value in values.items()
        ),
        *(column for column in input_columns if column not in schema.names),
    )


class Snapshot:
    """The tables of a store as of one version.

    ``marks`` holds progress markers that jobs commit atomically with their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, dict],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def _schema(self, name: str) -> StructType:
        if name in self.tables:
            return StructType.fromJson(self.tables[name]["schema"])
        if name in STORE_SCHEMAS:
            return STORE_SCHEMAS[name]
        raise KeyError(f"The store has no table {name!r}")

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _scan(self, name: str, folders: list[str], lineage: bool = True) -> DataFrame:
        schema = (
            self._schema(name)
            if lineage or name not in STORE_SCHEMAS
            else STORE_SCHEMAS[name]
        )
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )

    def read(self, name: str, lineage: bool = False) -> DataFrame:
        """Read a table with pending upserts applied. A declared table that was never written is empty.

        If ``lineage`` is true, include the extra columns that record where each row came from.
        """
        base_df = self._scan(name, self._folders(name), lineage)
        if (upserts_table := _get_upserts_table_name(name)) not in self.tables:
            return base_df
        key = base_df.columns[0]
        upserts_df = self.read(upserts_table)
        row_struct = struct(
            *(column for column in base_df.columns if column in upserts_df.columns)
        )
        latest_df = (
            upserts_df.groupBy(key)
            .agg(max_by(row_struct, "version").alias("row"))
            .select("row.*")
        )
        unchanged_df = base_df.join(upserts_df.select(key).distinct(), key, "left_anti")
        return unchanged_df.unionByName(latest_df, allowMissingColumns=True)

    def written_since(self, base_snapshot: "Snapshot", name: str) -> DataFrame:
        """Return the rows written to a table after ``base_snapshot``, including lineage columns."""
        base_folders = set(base_snapshot._folders(name))
        return self._scan(
            name,
            [folder for folder in self._folders(name) if folder not in base_folders],
        )

    def bookmark(self, name: str) -> str | None:
        """Return a bookmark of the table's current end for ``appended_after``, or None if it has no data."""
        return next(reversed(self._folders(name)), None)

    def appended_after(self, name: str, bookmark: str | None) -> DataFrame | None:
        """Return the rows appended after a bookmark, or None if the table has since been replaced."""
        folders = self._folders(name)
        return (
            self._scan(name, folders[folders.index(bookmark) + 1 :])
            if bookmark in folders
            else None
        )


class Change(Snapshot):
    """An uncommitted transaction on top of a snapshot. It can read its own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, location: str, base_snapshot: Snapshot):
        super().__init__(
            base_snapshot.spark,
            base_snapshot.version,
            deepcopy(base_snapshot.tables),
            deepcopy(base_snapshot.marks),
        )
        self.run_id = uuid.uuid4().hex
        self._location = location

    def _list(self, name: str, schema: StructType, folders: list[str]) -> None:
        self.tables[name] = {"schema": schema.jsonValue(), "folders": folders}

    def _write(self, name: str, df: DataFrame) -> tuple[str, StructType]:
        folder = f"{self._location}/{name}/{_PART_PREFIX}{uuid.uuid4().hex}"
        df = _conform_to_schema(name, df)
        write_parquet(df, folder, _COMPRESSION)
        return folder, df.schema

    def create(self, name: str) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if name not in self.tables:
            self._list(name, STORE_SCHEMAS[name], [])

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet data as a declared table. The files are never copied or modified."""
        self._list(
            name, STORE_SCHEMAS[name], [FileSystem(self.spark, path).absolute(path)]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        folder, schema = self._write(name, df)
        if name in self.tables:
            existing_schema = self._schema(name)
            schema = StructType(
                [
                    *existing_schema,
                    *(
                        field
                        for field in schema
                        if field.name not in existing_schema.names
                    ),
                ]
            )
        self._list(name, schema, [*self._folders(name), folder])
        return self._scan(name, [folder])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows. ``df`` may read from the same table."""
        folder, schema = self._write(name, df)
        self._list(name, schema, [folder])
        self.tables.pop(_get_upserts_table_name(name), None)
        return self._scan(name, [folder])

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows keyed on the table's first column. Call at most once per table in a transaction.

        Uses merge-on-read: only ``df`` is written until pending upserts are large enough to rewrite the table.
        """
        if name not in self.tables:
            self.replace(name, df)
            return
        self.append(
            _get_upserts_table_name(name),
            _conform_to_schema(name, df).withColumn("version", lit(self.version)),
        )
        table_bytes = estimate_size_bytes(self._scan(name, self._folders(name)))
        if estimate_size_bytes(self.read(_get_upserts_table_name(name))) > max(
            _MIN_MERGE_BYTES, table_bytes / 4
        ):
            self.replace(name, self.read(name, lineage=True))

    def compact(self, name: str, small_bytes: int) -> None:
        """Compact a table's most recent consecutive appends that are each smaller than ``small_bytes``."""
        retained_folders = list(self._folders(name))
        small_folders = []
        while (
            retained_folders
            and FileSystem(self.spark, retained_folders[-1]).size(retained_folders[-1])
            < small_bytes
        ):
            small_folders.append(retained_folders.pop())
        if len(small_folders) > 1:
            folder, schema = self._write(
                name, self._scan(name, small_folders).hint("rebalance")
            )
            self._list(name, schema, [*retained_folders, folder])

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table with this transaction's run ID and the current timestamp."""
        audit_columns = {"run_id": lit(self.run_id), "logged_at": current_timestamp()}
        return self.append(name, df.withColumns(audit_columns)).drop(*audit_columns)


class Store:
    """A transactional table store at ``location``, which may be any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = FileSystem(spark, str(location))
        self.location = self._files.absolute(str(location))
        self._last_seen = 0

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, *names: str) -> Self:
        """Create a store in the shared scratch directory and attach the named tables from ``data_dir``."""
        store = cls(spark, new_scratch_path(spark, "store"))
        with store.change() as txn:
            for name in names:
                txn.attach(name, table_path(data_dir, name))
        return store

    def _version_file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._last_seen, 1
        while step:
            if self._files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        return Snapshot(
            self.spark,
            version,
            **json.loads(self._files.read_text(self._version_file(version))),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction and commit its writes atomically if the block exits without an error.

        Intermediate tables created inside the block are deleted on exit, so afterwards use only
        DataFrames returned by the transaction.
        """
        base_snapshot = self.snapshot()
        txn = Change(self.location, base_snapshot)
        with scratch_scope(self.spark):
            yield txn
        if (txn.tables, txn.marks) != (base_snapshot.tables, base_snapshot.marks):
            self._publish(txn)

    def _publish(self, txn: Change) -> None:
        manifest = json.dumps({"tables": txn.tables, "marks": txn.marks})
        with _PUBLISH_LOCK:
            if self._newest_version() != txn.version:
                raise WriteConflictError(self.location)
            self._files.publish_text(self._version_file(txn.version + 1), manifest)
            if self.spark.conf.get(_VIEW_STORE_CONFIG_KEY, None) == self.location:
                register_base_views(self.spark, txn.read, self.location)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed jobs. Safe to delete only while no job is running."""
        referenced_folders = {
            folder
            for table in self.snapshot().tables.values()
            for folder in table["folders"]
        }
        folders = (
            f"{self.location}/{table}/{part}"
            for table in self._files.folder_names(self.location)
            for part in self._files.folder_names(f"{self.location}/{table}")
            if part.startswith(_PART_PREFIX)
        )
        return [folder for folder in folders if folder not in referenced_folders]
