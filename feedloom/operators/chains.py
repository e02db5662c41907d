"""Replay order-dependent rows sequentially within each chain, running independent chains in parallel.

Each row references two keys and can only affect rows connected to it through shared keys. Each
connected component (a chain) must be processed in order by a single task, but separate chains can
run concurrently.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import StructType

from feedloom.execution import map_batches, materialize, get_shuffle_partitions
from feedloom.operators.identities import connected_components, small_graph_components
from feedloom.operators.joins import lookup

ReplayFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def label_chains(
    rows: DataFrame,
    keys: tuple[Column, Column],
    order_by: str,
    row_count: int,
    block_rows: int,
) -> DataFrame:
    """Add a ``chain`` label shared by rows connected through their two 64-bit ``keys``, if not already present.

    Labels remain valid after rows are filtered out. Keys may be hashes, since a collision only
    merges two chains.
    """
    if "chain" in rows.columns:
        return rows
    edges = rows.select(*keys).toDF("left", "right")
    nodes = rows.withColumn("node", keys[0])
    if row_count > block_rows:
        labelled = lookup(
            nodes, connected_components(edges, block_rows), "node", row_id=order_by
        )
    else:
        labelled = nodes.join(broadcast(small_graph_components(edges)), "node")
    return labelled.select(*rows.columns, col("label").alias("chain"))


def _skip_partial_chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skip leading rows that continue a chain from the previous partition."""
    started = False
    for batch in batches:
        start_index = 0 if started else pc.index(batch["starts_chain"], True).as_py()
        if started := start_index >= 0:
            yield batch.slice(start_index).drop_columns("starts_chain")


def replay_chains(
    rows: DataFrame,
    order_by: str,
    replay_fn: ReplayFunction,
    schema: StructType | str,
    row_count: int,
    block_rows: int,
) -> DataFrame:
    """Apply ``replay_fn`` to each chain, sorted by ``order_by``, and materialize the result.

    To bound per-task memory, a chain longer than ``block_rows`` is replayed only to the end of its
    first partition. The caller must process the remaining rows in a later call.
    """
    num_blocks = math.ceil(row_count / block_rows)
    num_partitions = max(get_shuffle_partitions(rows), num_blocks)
    if row_count <= block_rows:
        partitioned = rows.repartition(
            min(num_partitions, row_count), "chain"
        ).sortWithinPartitions(order_by)
        return materialize(map_batches(partitioned, replay_fn, schema))
    chain_stats = rows.groupBy("chain").agg(
        count("*").alias("length"), F.min(order_by).alias("first")
    )
    with_stats = materialize(lookup(rows, chain_stats, "chain", row_id=order_by))
    is_long = col("length") > block_rows
    starts_chain = (col(order_by) == col("first")).alias("starts_chain")
    short_chains = (
        with_stats.filter(~is_long)
        .select(*rows.columns)
        .repartition(num_partitions, "chain")
        .sortWithinPartitions(order_by)
    )
    long_chains = with_stats.filter(is_long).select(*rows.columns, starts_chain)
    long_chains = long_chains.repartitionByRange(
        num_blocks, "chain", order_by
    ).sortWithinPartitions("chain", order_by)
    prefix_results = map_batches(
        long_chains, lambda batches: replay_fn(_skip_partial_chain(batches)), schema
    )
    return materialize(
        map_batches(short_chains, replay_fn, schema).unionByName(prefix_results)
    )
