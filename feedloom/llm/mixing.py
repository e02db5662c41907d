"""Mix sources according to target weights, preserving the mixture's proportions in every shard.

The mixture is measured in blocks with a fixed word count. Blocks are allocated by the Sainte-Laguë
method: each goes to the source with the highest quotient target / (2 * blocks allocated + 1).
Allocations never decrease as the total grows, so apportioning the cumulative block count at each
shard boundary gives integer per-shard quotas that sum to the quotas of the whole mixture.

Each source's documents are concatenated in a seeded random order, once per epoch, and this stream
is split into blocks. Shards consume their quotas from it sequentially, so no document is repeated
until its source is exhausted, and at most one document per source is truncated.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedloom.execution import get_shuffle_partitions
from feedloom.llm.corpus import (
    wrap_in_struct,
    join_null_safe,
    checkpoint_to_parquet,
    word_count,
)

# Block size shrinks until the smallest target spans this many blocks, limiting rounding error to about 1% per source.
_MIN_BLOCKS = 100


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    cycle_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(map(float, cycle)))[cycle_index])
    )


def compute_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    A budget of ``budget_share`` times the total size is split by weight. Each target is capped at
    ``max_epochs`` times its source's size and the excess is redistributed (water-filling). With
    sources sorted in the order they reach their caps, capping a prefix leaves the rest some number of
    words per unit of weight. The final level is the maximum over all prefixes, so no loop is needed.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    cap_window = Window.orderBy(asc_nulls_last(try_divide(cap, weight)), "source")
    global_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_cap = (
        F.sum(cap).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    prefix_weight = (
        F.sum(weight).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
    remaining_budget = (
        budget_share * F.sum("source_size").over(global_window) - prefix_cap
    )
    level = when(
        weight > 0,
        try_divide(remaining_budget, F.sum(weight).over(global_window) - prefix_weight),
    )
    uncapped = coalesce(weight * F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", least(cap.cast("double"), uncapped))
        .drop("level")
    )


def allocate_shard_quotas(
    targets: DataFrame, num_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Apportion ``num_blocks``, returning a ``quota`` and stream offset ``first_block`` per ``shard`` and ``source``.

    Not every quotient needs to be enumerated. With n sources, a source's rounded share of n / 2
    fewer blocks is a lower bound on its allocation, and of n / 2 more, an upper bound. Only
    quotients between the bounds are ranked; ties are broken by source in code point order, nulls last.
    """
    global_window = Window.partitionBy()
    active_sources = targets.filter(col("target") > 0).select(
        "source",
        "target",
        (col("target") / F.sum("target").over(global_window)).alias("share"),
        (count("*").over(global_window) / 2 + 1).alias("margin"),
    )
    # Explode shard boundaries in two steps to spread each source's boundaries across tasks.
    num_shards = math.ceil(num_blocks / blocks_per_shard)
    stride = math.isqrt(num_shards) + 1
    shard_ranges = active_sources.withColumn(
        "start", explode(sequence(lit(0), lit(num_shards), lit(stride)))
    )
    boundaries = sequence("start", least(col("start") + stride - 1, lit(num_shards)))
    offset = least(col("shard").cast("bigint") * blocks_per_shard, lit(num_blocks))

    def round_share(block_count: Column) -> Column:
        return floor(col("share") * greatest(block_count, lit(0)) + 0.5)

    boundary_window = Window.partitionBy("start", "shard")
    bounds = (
        shard_ranges.repartition(min(stride, get_shuffle_partitions(targets)), "start")
        .withColumn("shard", explode(boundaries))
        .withColumns(
            {
                "sure": round_share(offset - col("margin")),
                "most": round_share(offset + col("margin")),
            }
        )
        .withColumn("contested", offset - F.sum("sure").over(boundary_window))
    )
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        boundary_window.orderBy(desc(quotient), asc_nulls_last("source"))
    )
    shard_starts = checkpoint_to_parquet(
        bounds.withColumn("held", explode(sequence("sure", "most")))
        .withColumn("wins", rank <= col("contested"))
        .groupBy("start", "shard", "source")
        .agg((F.first("sure") + count_if("wins")).alias("first_block"))
        .drop("start")
    )
    shard_ends = shard_starts.select(
        (col("shard") - 1).alias("shard"),
        "source",
        col("first_block").alias("end_block"),
    )
    return join_null_safe(shard_starts, shard_ends, ["shard", "source"]).select(
        "shard",
        "source",
        "first_block",
        (col("end_block") - col("first_block")).alias("quota"),
    )


def _random_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _with_stream_offsets(units: DataFrame) -> DataFrame:
    """Add each unit's word ``offset`` in its source's stream, ordered by the random sort key ``lot``.

    The key's leading bits split a source into about sqrt(total units) buckets. Running sums within
    each bucket and over the bucket totals avoid processing a large source in a single task.
    """
    bucket_bits = max(1, units.count().bit_length() // 2)
    unit_words = col("size") * col("copies")
    bucketed = units.withColumns(
        {"stretch": shiftright("lot", 64 - bucket_bits), "words": unit_words}
    )

    def sum_prior_words(window: Window) -> Column:
        return F.sum("words").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("words")

    starts = (
        bucketed.groupBy("source", "stretch")
        .agg(F.sum("words").alias("words"))
        .select(
            "source",
            "stretch",
            sum_prior_words(Window.partitionBy("source").orderBy("stretch")).alias(
                "start"
            ),
        )
    )
    local_offset = sum_prior_words(
        Window.partitionBy("source", "stretch").orderBy("lot", "doc_id", "size")
    )
    joined = join_null_safe(
        bucketed.withColumn("within", local_offset),
        checkpoint_to_parquet(starts),
        ["source", "stretch"],
    )
    return joined.select(*units.columns, (col("start") + col("within")).alias("offset"))


class Mixture(NamedTuple):
    """A sampling plan for a mixture. ``units`` has one row per distinct combination of id, source and text."""

    units: DataFrame
    quotas: DataFrame
    block_words: int
    seed: int

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = aggregate(
            "uses.n_words", lit(0).cast("bigint"), lambda acc, n_words: acc + n_words
        )
        rows = self.units.withColumn("copy", explode(sequence(lit(1), "copies")))
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def placements(self) -> DataFrame:
        """Return each sample of a unit with its ``epoch``, prefix length ``n_words`` and starting ``shard``.

        Each stream is split into bins the size of its source's largest quota, which turns the range
        join between blocks and quotas into an equi-join.
        """
        quotas = self.quotas.filter(col("quota") > 0)
        first = col("first_block")
        last = col("first_block") + col("quota") - 1
        bin_sizes = checkpoint_to_parquet(
            quotas.groupBy("source").agg(F.max("quota").alias("cell_blocks"))
        )

        def get_bin(block: Column) -> Column:
            return _floor_divide(block, col("cell_blocks"))

        binned_quotas = join_null_safe(quotas, bin_sizes, ["source"]).select(
            *quotas.columns,
            explode(sequence(get_bin(first), get_bin(last))).alias("cell"),
        )
        samples = self.units.select("doc_id", "source", "lot", inline("uses"))
        samples = join_null_safe(samples, bin_sizes, ["source"]).withColumn(
            "cell", get_bin(col("block"))
        )
        matched = join_null_safe(samples, binned_quotas, ["source", "cell"]).filter(
            col("block").between(first, last)
        )
        return matched.select("doc_id", "lot", "shard", "epoch", "n_words")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixture: one full row of ``docs`` per sample, with ``shard``, ``epoch`` and ``n_words``.

        These three columns replace any existing columns with the same names.
        """
        new_cols = ["shard", "epoch", "n_words"]
        rows = wrap_in_struct(
            docs.drop(*new_cols), doc_id=col("doc_id"), lot=_random_sort_key(self.seed)
        )
        return join_null_safe(
            rows, checkpoint_to_parquet(self.placements()), ["doc_id", "lot"]
        ).select("row.*", *new_cols)


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 256,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` has one ``weight`` per ``source``. Null is a valid source, and sources without a weight
    are not sampled. Null or blank text has no words and is never sampled. Rows with the same id,
    source and text are sampled together and contribute equal word counts. The result is deterministic
    for a given seed, regardless of partitioning. Empty input produces an empty mixture.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _random_sort_key(seed).alias("lot"),
        word_count("text").alias("size"),
    )
    units = checkpoint_to_parquet(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    )
    source_sizes = units.groupBy("source").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    weighted = join_null_safe(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    ).fillna(0, "weight")
    targets = checkpoint_to_parquet(
        compute_capped_targets(weighted, budget_share, max_epochs)
    )

    total_target, min_target = (
        targets.filter(col("target") > 0).agg(F.sum("target"), F.min("target")).first()
    )
    block_words = max(1, min(block_words, int((min_target or 0) / _MIN_BLOCKS)))
    num_blocks = round((total_target or 0) / block_words)
    quotas = checkpoint_to_parquet(
        allocate_shard_quotas(targets, num_blocks, max(1, shard_words // block_words))
    )
    allocations = quotas.groupBy("source").agg(
        (F.sum("quota") * block_words).alias("granted")
    )
    sources = checkpoint_to_parquet(
        join_null_safe(targets, allocations, ["source"], "left").fillna(0, "granted")
    )

    def build_sample(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("offset")
        n_words = least("size", _floor_divide(col("granted") - start, col("copies")))
        return struct(
            epoch.alias("epoch"),
            _floor_divide(start, block_words).alias("block"),
            n_words.alias("n_words"),
        )

    samples = F.filter(
        transform(lit(list(range(max_epochs))), build_sample),
        lambda sample: sample["n_words"] > 0,
    )
    planned_units = join_null_safe(
        _with_stream_offsets(units), sources, ["source"]
    ).withColumn("uses", samples)
    return Mixture(planned_units, quotas, block_words, seed)
