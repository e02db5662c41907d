import heapq
import random
from collections import Counter

import pytest

from feedloom.llm.mixing import (
    compute_capped_targets,
    assign_cyclic_weights,
    plan_mixture,
    allocate_shard_quotas,
)
from feedloom.llm.queries import source_mixture
from tests.llm.corpus import (
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, create_df, collect_rows


def compute_redistributed_targets(sizes, weights, budget_ratio=1.5):
    targets, budget, uncapped = (
        {},
        budget_ratio * sum(sizes.values()),
        {s for s in sizes if weights[s]},
    )
    while uncapped:
        allocations = {
            s: budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        capped = {s: 2 * sizes[s] for s in uncapped if allocations[s] > 2 * sizes[s]}
        targets |= capped or allocations
        budget, uncapped = budget - sum(capped.values()), uncapped - set(targets)
    return dict.fromkeys(sizes, 0) | targets


def assert_mixture_matches_targets(result, rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    assert_same_rows(
        [(r.doc_id, r.size, r.source) for r in result],
        ((r[0], len(tokenize(r[1])), r[3]) for r in rows),
    )
    sampled_words = Counter()
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=2)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(9)
    sources = ["hot"] * 4 + ["B", "a", "é", "￿", "😀", "", None]
    return [
        (n, "w " * rng.randrange(200), "en", rng.choice(sources)) for n in range(900)
    ]


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99, 3.0])
def test_capped_targets_match_iterative_redistribution(spark, share):
    rng = random.Random(share)
    rows = [
        (f"s{n}", rng.choice([0, 7, 500, 90_000]), float(rng.choice([0, 1, 2, 5])))
        for n in range(25)
    ]
    result = compute_capped_targets(
        create_df(spark, "source string, source_size bigint, weight double", rows),
        share,
        2,
    )
    expected = compute_redistributed_targets(
        {s: size for s, size, _ in rows}, {s: weight for s, _, weight in rows}, share
    )
    assert dict(collect_rows(result, "source", "target")) == pytest.approx(expected)


def test_shard_quotas_match_sequential_sainte_lague_allocation(spark):
    targets = {"a": 5300.0, "b": 2400.0, "c": 2400.0, "d": 800.0, "e": 9.0, "f": 0.0}
    quotients = sorted((-target, source) for source, target in targets.items())
    allocated = Counter()
    expected = Counter()
    for block in range(1003):
        _, source = heapq.heappop(quotients)
        allocated[source] += 1
        expected[block // 10, source] += 1
        heapq.heappush(
            quotients, (-targets[source] / (2 * allocated[source] + 1), source)
        )
    quotas = allocate_shard_quotas(
        create_df(spark, "source string, target double", targets.items()), 1003, 10
    ).filter("quota > 0")
    assert {
        (shard, source): quota
        for shard, source, quota in collect_rows(quotas, "shard", "source", "quota")
    } == expected


def test_mixture_depends_on_seed_but_not_partitioning(spark, as_if_large, skewed):
    docs = documents(spark, skewed)
    baseline, repartitioned, reseeded = (
        plan_mixture(df, assign_cyclic_weights(df), seed=seed).per_document().collect()
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert_mixture_matches_targets(baseline, skewed)
    assert set(baseline) == set(repartitioned) != set(reseeded)


def test_shards_match_planned_word_counts_and_source_proportions(
    spark, as_if_large, skewed
):
    docs = with_conflicting_columns(documents(spark, skewed))
    mixture = plan_mixture(docs, assign_cyclic_weights(docs), shard_words=20_000)
    plan_rows = mixture.per_document().collect()
    mixed_df = mixture.apply(docs)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert_same_rows(
        mixed_df.groupBy("doc_id").sum("n_words"),
        ((row.doc_id, row.taken) for row in plan_rows if row.taken),
    )
    targets = {row.source: row.target for row in plan_rows}
    full_shards = mixed_df.filter(f"shard < {sum(targets.values()) // 20_000}")
    for _, source, n_words in collect_rows(
        full_shards.groupBy("shard", "source").sum("n_words")
    ):
        assert n_words == pytest.approx(
            20_000 * targets[source] / sum(targets.values()), abs=400
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "blank"),
        (2, " \n", None, "blank"),
        (None, "a\tb c", None, None),
        (3, "w " * 300_000, None, "long"),
    ]
    rows += [(4, "one two three", None, "twins")] * 2 + [
        (4, "other text", None, "twins"),
        (None, "x", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = plan_mixture(docs, assign_cyclic_weights(docs))
    plan_rows = mixture.per_document().collect()
    assert_mixture_matches_targets(plan_rows, rows)
    assert sum(
        n_words for n_words, in collect_rows(mixture.apply(docs), "n_words")
    ) == sum(row.taken for row in plan_rows)


def test_sample_corpus_mixture_matches_targets(spark, sample_dir):
    assert_mixture_matches_targets(
        source_mixture(spark, sample_dir).collect(),
        read_parquet_rows(sample_dir, "documents"),
    )
