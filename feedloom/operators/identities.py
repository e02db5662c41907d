"""Resolve customer identities by grouping ids linked through shared emails."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from feedloom.execution import (
    BLOCK_ROWS,
    map_batches,
    materialize,
    evaluate_once,
    union_all,
)
from feedloom.functions.text import fold, strip
from feedloom.operators.joins import lookup


def _merge_with_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which immediately contracts a star centred on its lowest id. Later
    iterations rank by a new hash, which shrinks any graph by at least a quarter on average (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """

    def get_rank(node: Column) -> Column:
        return xxhash64(node, lit(iteration)) if iteration else node

    left, right = col("left"), col("right")
    lower_ranked = when(get_rank(left) <= get_rank(right), left).otherwise(right)
    endpoints = edges.select(
        explode(array(left, right)).alias("node"), lower_ranked.alias("lower")
    )
    return endpoints.groupBy("node").agg(
        min_by("lower", get_rank(col("lower"))).alias("label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, row_id: str, keys_like: DataFrame
) -> DataFrame:
    label_lookup = labels.select("node", "label").toDF(column, "relabelled")
    joined = lookup(
        df, label_lookup, column, "left", row_id=row_id, keys_like=keys_like
    )
    return joined.withColumn(column, coalesce("relabelled", column)).select(*df.columns)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            parent[find_root(left)] = find_root(right)
    nodes = list(parent)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "label": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def small_graph_components(edges: DataFrame) -> DataFrame:
    """Compute connected components in a single task. The edges must fit in one block."""
    return map_batches(edges.repartition(1), _union_find, "node bigint, label bigint")


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each ``node`` in the edge list (``left``, ``right``) a ``label`` identifying its component.

    The graph is contracted in parallel, in a number of iterations logarithmic in its size even for
    one long chain. Once at most ``block_rows`` edges remain, a single task finishes with union-find.
    """
    label_history = []
    edges = materialize(edges)
    while True:
        labels = materialize(_merge_with_neighbours(edges, len(label_history)))
        label_history.append(labels)
        contracted = edges.withColumn("edge_id", xxhash64("left", "right"))
        for endpoint in ("left", "right"):
            contracted = _relabel(contracted, endpoint, labels, "edge_id", edges)
        edges = materialize(
            contracted.drop("edge_id").filter(col("left") != col("right")).distinct()
        )
        if edges.count() <= block_rows:
            break
    components = small_graph_components(edges)
    for labels in reversed(label_history):
        components = _relabel(labels, "label", materialize(components), "node", labels)
    return materialize(components)


def customer_identity_groups(customers: DataFrame, temp_survey: DataFrame) -> DataFrame:
    """Return one row per customer id with its group of ids linked directly or transitively by shared emails.

    Each id is linked only to the lowest id with the same email, so the edge count stays linear rather
    than quadratic for a placeholder address with millions of users.
    """
    id_email_pairs = union_all(
        df.select("customer_id", "email", lit(is_stored).alias("is_stored"))
        for df, is_stored in ((customers, True), (temp_survey, False))
    ).dropna(subset="customer_id")
    customer_emails = id_email_pairs.select(
        "customer_id", strip("email").alias("email")
    )
    customer_emails = customer_emails.select(
        "customer_id", evaluate_once(fold("email")).alias("email_key")
    ).filter(col("email_key") != "")
    shared_emails = (
        customer_emails.groupBy("email_key")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(col("lowest") < col("highest"))
    )
    edges = lookup(
        customer_emails.distinct(),
        shared_emails,
        "email_key",
        row_id="customer_id",
        keys_like=customer_emails,
    )
    components = connected_components(
        edges.select("customer_id", "lowest").toDF("left", "right")
    )

    groups = components.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup(components, groups, "label", row_id="node").withColumnRenamed(
        "node", "customer_id"
    )
    customer_ids = id_email_pairs.groupBy("customer_id").agg(
        bool_or("is_stored").alias("is_stored")
    )
    return customer_ids.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "is_stored",
    )
