"""Execution helpers: materialization, size estimates and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

import feedloom
from feedloom.filesystem import FileSystem

# Maximum rows per task for steps that must run sequentially.
BLOCK_ROWS = 1_000_000

# Minimum compressed input size that justifies a CPU-heavy task, and Spark's minimum split size.
_MIN_TASK_BYTES = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/feedloom/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write to a new directory. Skip the ``_SUCCESS`` marker, since the path is only exposed once complete."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table in the checkpoint directory and read it back.

    The table survives executor loss. Unlike a Spark checkpoint, it supports column pruning and
    gives the optimizer accurate size statistics. It is read with ``spark`` if given, otherwise
    with the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    scratch_paths = _scratch_tables.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables that ``materialize`` writes in this context and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def materialize_shuffle(rows: DataFrame) -> DataFrame:
    """Eagerly run the shuffle stages of ``rows`` so that downstream queries reuse the shuffle files.

    Equivalent to ``createDataFrame(rows.rdd, rows.schema)`` without row conversion. Nothing else is
    persisted and lost files are recomputed from lineage, so the source tables must remain available.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    result_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(result_jdf, spark)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(
    rows: DataFrame, partition_key: Column | str, split_bytes: int = _MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition to parallelize CPU-heavy work when the input is too small for Spark to split.

    An input with at least ``split_bytes`` per core is returned unchanged, so this never
    shuffles a large table.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if not _MIN_TASK_BYTES < size_bytes < parallelism * split_bytes:
        return rows
    return rows.repartition(
        min(parallelism, math.ceil(size_bytes / _MIN_TASK_BYTES)), partition_key
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines an expression into filters, where it loses subexpression elimination.
    Catalyst does not inline through generators, so a single-row generator acts as a barrier.
    """
    return explode(array(expression))


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow``, pickling this package by value so that executors need not install it."""
    cloudpickle.register_pickle_by_value(feedloom)
    return rows.mapInArrow(function, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
