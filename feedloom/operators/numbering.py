"""Assign consecutive ids in arrival order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from feedloom.execution import materialize

# monotonically_increasing_id stores the partition id in the upper bits and the row position in these lower bits.
_ROW_POSITION_BITS = 33


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size: Column, after: int
) -> DataFrame:
    """Sort globally and add each partition's offset: ``after`` plus the sum of ``size`` over earlier partitions.

    Only the per-partition sums are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_partition", shiftright("_serial", _ROW_POSITION_BITS).cast("int")
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").agg(F.sum(size)).collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    partition_offsets = lit(list(accumulate(ordered_sizes, initial=after))).cast(
        "array<bigint>"
    )
    return sorted_df.withColumn("_earlier", partition_offsets[col("_partition")])


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by ``order_by``, which must be unique per row.

    The rows are sorted globally and materialized once, along with each row's position in its partition.
    """
    row_position = col("_serial").bitwiseAND((1 << _ROW_POSITION_BITS) - 1)
    numbered = _sort_with_partition_offsets(df, order_by, lit(1), after).withColumn(
        id_column, col("_earlier") + row_position + 1
    )
    return numbered.drop("_serial", "_partition", "_earlier")


def with_offsets(
    groups: DataFrame, size_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``offset``: the sum of ``size_column`` over all preceding rows when sorted by ``order_by``.

    This lets rows already numbered within groups, such as records within files, get ids without being sorted.
    """
    size = col(size_column)
    running_total = F.sum(size).over(
        Window.partitionBy("_partition").orderBy("_serial")
    )
    return _sort_with_partition_offsets(groups, order_by, size, 0).select(
        *groups.columns, (col("_earlier") + running_total - size).alias("offset")
    )
