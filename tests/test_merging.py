"""Compare operators that depend on row order or dependency chains with sequential reference implementations."""

import random

import pytest

from feedloom.operators import chains
from feedloom.operators.customers import insert_new_customers, upsert_customers
from feedloom.operators.identities import connected_components
from feedloom.operators.numbering import assign_ids
from feedloom.operators.renumbering import (
    NEW_ID_CONFLICT,
    MISSING_ID,
    OLD_ID_NOT_FOUND,
    SUPERSEDED,
    NEW_ID_TAKEN,
    renumber_at_once,
    renumber_in_order,
)
from tests import sequential
from tests.support import assert_same_rows, create_df, collect_rows

CANDIDATE_SCHEMA = (
    "customer_id bigint, name string, email string, region string, position bigint"
)


def build_candidate_rows(pairs):
    return [
        (key, f"name {position}", str(email), None, position)
        for position, (key, email) in enumerate(pairs)
    ]


def customers(spark, ids=()):
    return create_df(
        spark, "customers", [(key, "stored", f"stored {key}") for key in ids]
    )


def build_rekey_requests(id_pairs):
    return [
        (request_id, "rekey", old_id, new_id)
        for request_id, (old_id, new_id) in enumerate(id_pairs)
    ]


def test_skipped_row_does_not_block_later_inserts(spark):
    candidates_df = create_df(
        spark, CANDIDATE_SCHEMA, build_candidate_rows([(1, "é"), (2, "E"), (2, "b")])
    )
    assert_same_rows(
        insert_new_customers(candidates_df, customers(spark)).select("position"),
        [(0,), (2,)],
    )


@pytest.mark.parametrize("block_rows", [1_000_000, 4000])
def test_insert_resolves_long_conflict_chain(spark, block_rows):
    rows = build_candidate_rows(((i + 1) // 2, i // 2) for i in range(10_000))
    inserted_df = insert_new_customers(
        create_df(spark, CANDIDATE_SCHEMA, rows), customers(spark), block_rows
    )
    assert_same_rows(inserted_df, rows[::2])


@pytest.fixture
def replay_tasks(monkeypatch):
    """Record the number of write tasks for each DataFrame materialized during replay."""
    task_counts, materialize = [], chains.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        task_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(chains, "materialize", materialize_spy)
    return task_counts


@pytest.mark.parametrize("block_rows", [1_000_000, 2000])
def test_independent_conflict_chains_replay_in_parallel(
    spark, replay_tasks, block_rows
):
    rows = build_candidate_rows(
        (9 * chain + (link + 1) // 2, (chain, link // 2))
        for link in range(7)
        for chain in range(3000)
    )
    reference = sequential.CustomerTable([])
    inserted_df = insert_new_customers(
        create_df(spark, CANDIDATE_SCHEMA, rows), customers(spark), block_rows
    )
    assert_same_rows(inserted_df, [row for row in rows if reference.insert(row[:4])])
    assert len(replay_tasks) <= 2 and replay_tasks[-1] >= 8


def test_independent_id_swaps_replay_in_parallel(spark, replay_tasks):
    id_pairs = [
        (3 * pair + old, 3 * pair + new)
        for old, new in ((0, 2), (1, 0), (2, 1))
        for pair in range(3000)
    ]
    ids = [key for key in range(9000) if key % 3 < 2]
    mapping, _ = renumber_in_order(
        customers(spark, ids),
        create_df(spark, "customer_requests", build_rekey_requests(id_pairs)),
        "customer_id",
    )
    assert_same_rows(
        mapping,
        sequential.replay_rekey_requests(ids, build_rekey_requests(id_pairs))[
            0
        ].items(),
    )
    assert replay_tasks == [8]


def test_upsert_with_dense_conflicts_matches_sequential_reference(spark):
    rng = random.Random(1)
    rows = build_candidate_rows(
        (rng.randrange(300), rng.randrange(300)) for _ in range(1500)
    )
    reference = sequential.CustomerTable(collect_rows(customers(spark, range(5))))
    for row in rows:
        reference.upsert(row[:4])
    merged_df = upsert_customers(
        create_df(spark, CANDIDATE_SCHEMA, rows),
        customers(spark, range(5)),
        block_rows=40,
    )
    assert_same_rows(merged_df.drop("outcome"), reference.by_id.values())


def test_upsert_matches_on_email_until_id_exists(spark):
    candidates_df = create_df(
        spark,
        CANDIDATE_SCHEMA,
        build_candidate_rows([(2, "stored 1"), (2, "new"), (2, "stored 1")]),
    )
    expected = [
        (1, "name 0", "stored 1", None, "updated"),
        (2, "name 2", "new", None, "inserted"),
    ]
    assert_same_rows(upsert_customers(candidates_df, customers(spark, [1])), expected)


def generate_rekey_pairs():
    rng = random.Random(2)
    return [
        (rng.randrange(300), rng.choice([7, 250, rng.randrange(300)]))
        for _ in range(900)
    ]


@pytest.mark.parametrize(
    ("ids", "moves", "block_rows"),
    [
        ([1, 2], [(1, 9), (2, 1), (9, 2), (2, 2), (5, 6), (1, 2)], 100),
        ([0], [(step, step + 1) for step in range(10_000)], 4000),
        (range(150), generate_rekey_pairs(), 300),
    ],
    ids=["swap", "chain", "crowded"],
)
def test_rekey_requests_replay_in_order(spark, ids, moves, block_rows):
    requests = create_df(spark, "customer_requests", build_rekey_requests(moves) * 2)
    mapping, rejected_df = renumber_in_order(
        customers(spark, ids), requests, "customer_id", block_rows
    )
    expected_mapping, rejected_ids = sequential.replay_rekey_requests(
        ids, build_rekey_requests(moves)
    )
    assert_same_rows(
        mapping,
        [
            (old_id, new_id)
            for old_id, new_id in expected_mapping.items()
            if old_id != new_id
        ],
    )
    assert_same_rows(
        rejected_df.select("request_id"), [(request_id,) for request_id in rejected_ids]
    )


def test_bulk_renumbering_reports_rejection_reasons(spark):
    id_pairs = [(1, 10), (1, 11), (2, 1), (3, 12), (4, 12), (9, 13), (1, None)]
    requests = create_df(spark, "customer_requests", build_rekey_requests(id_pairs) * 2)
    mapping, rejected_df = renumber_at_once(
        customers(spark, range(1, 5)), requests, "customer_id"
    )
    assert collect_rows(mapping) == [(1, 11)]
    reasons = {
        0: SUPERSEDED,
        2: NEW_ID_TAKEN,
        3: NEW_ID_CONFLICT,
        4: NEW_ID_CONFLICT,
        5: OLD_ID_NOT_FOUND,
        6: MISSING_ID,
    }
    assert_same_rows(rejected_df.select("request_id", "reason"), reasons.items())


def test_connected_components_of_chain_star_and_pair(spark):
    expected_components = [range(3000), range(5000, 6000), range(-2, 0)]
    edges = (
        [(n, n + 1) for n in range(2999)]
        + [(n, 5999) for n in range(5000, 5999)]
        + [(-1, -2)]
    )
    components = connected_components(
        create_df(spark, "left bigint, right bigint", edges), block_rows=300
    )
    nodes_by_label = {}
    for node, label in collect_rows(components, "node", "label"):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(list, expected_components)
    )


def test_ids_are_consecutive_across_partitions(spark, as_if_large):
    keys = random.Random(3).sample(range(-(2**40), 2**40), 5000)
    numbered_df = assign_ids(
        create_df(spark, "key bigint", [(key,) for key in keys]),
        "id",
        ["key"],
        after=2**33,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df.select("id", "key"), enumerate(sorted(keys), 2**33 + 1)
    )
