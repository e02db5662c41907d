import random
from collections import defaultdict

import numpy as np
import pytest

from feedloom.llm import jaccard_join, overlaps, postings
from feedloom.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
    choose_size_boundary,
)
from feedloom.llm.queries import near_duplicates
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    get_shuffle_bytes_written,
)


def build_shingle_sets(rows, width=5):
    tokens_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text, *_ in rows
    }
    return {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in tokens_by_doc.items()
    }


def find_similar_documents(sets, threshold_pct=75):
    inverted_index = defaultdict(set)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    neighbors = {}
    for doc_id, shingles in sets.items():
        candidates = set().union(*(inverted_index[shingle] for shingle in shingles)) - {
            doc_id
        }
        neighbors[doc_id] = [
            c
            for c in candidates
            if 100 * len(shingles & sets[c]) >= threshold_pct * len(shingles | sets[c])
        ]
    return neighbors


def brute_force_cluster(rows, width=5, threshold_pct=75):
    sets = build_shingle_sets(rows, width)
    neighbors = find_similar_documents(sets, threshold_pct)
    component_ids = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


def assign_random_ids(rng, texts):
    return [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts)
    ]


def generate_near_duplicates():
    rng, texts = random.Random(5), []
    footer = generate_random_words(rng, 12)
    for _ in range(60):
        variants = [
            generate_random_words(rng, rng.choice([1, 4, 7, 12, 25, 30, 60, 120]))
            + footer * (rng.random() < 0.4)
        ]
        for _ in range(rng.randrange(12)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    return assign_random_ids(rng, texts)


@pytest.mark.parametrize("boundary", [None, 0, 6, 1000])
def test_clusters_near_threshold_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(postings, "_BUCKET_POSTINGS", 2000)
    rows = generate_near_duplicates()
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), boundary=boundary),
        brute_force_cluster(rows),
    )


@pytest.mark.parametrize(("boundary", "instalment"), [(None, 1000), (0, 4)])
def test_similar_pairs_and_counts_match_brute_force(
    spark, as_if_large, monkeypatch, boundary, instalment
):
    monkeypatch.setattr(jaccard_join, "_MAX_INSTALMENT", instalment)
    rows = [*generate_near_duplicates(), (1, None), (2, ""), (3, "")]
    sets = build_shingle_sets(rows)
    neighbors = find_similar_documents(sets)
    canonical_ids = {
        doc_id: min([doc_id, *(n for n in neighbors[doc_id] if sets[n] == shingles)])
        for doc_id, shingles in sets.items()
    }
    expected_pairs = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left in sets
        for right in neighbors[left]
        if canonical_ids[left] == left < right == canonical_ids[right]
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, rows[0][1])])
    )
    result = find_similar_pairs(docs_df, boundary=boundary)
    assert len(expected_pairs) > 100
    assert_same_rows(result.links, expected_pairs)
    assert_same_rows(
        result.link_counts(),
        ((i, len(sets[i]), canonical_ids[i], len(neighbors[i])) for i in sets),
    )


def test_empty_input_has_no_similar_pairs(spark):
    result = find_similar_pairs(documents(spark, []))
    assert result.links.isEmpty() and result.link_counts().isEmpty()


@pytest.mark.parametrize("boundary", [0, 3])
def test_long_posting_lists_of_dissimilar_sets_match_brute_force(
    spark, as_if_large, boundary
):
    rng = random.Random(6)
    rows = assign_random_ids(
        rng,
        [
            generate_random_words(rng, rng.randrange(4, 14), vocabulary=22)
            for _ in range(700)
        ],
    )
    result_df = near_duplicate_groups(documents(spark, rows), 1, 70, boundary)
    assert_same_rows(result_df, brute_force_cluster(rows, 1, 70))


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng = random.Random(7)
    pair_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda df, *args: pair_counts.append(df.count()) or original_verify(df, *args),
    )
    base_words = generate_random_words(rng, 150)
    rows = assign_random_ids(
        rng,
        [
            apply_random_edits(rng, base_words, 2) + generate_random_words(rng, 1)
            for _ in range(2000)
        ],
    )
    assert (
        len(
            set(
                collect_rows(
                    near_duplicate_groups(documents(spark, rows)), "component_id"
                )
            )
        )
        == 1
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_large_cluster_of_short_near_duplicates_skips_subset_enumeration(
    spark, monkeypatch
):
    rng = random.Random(11)
    row_counts = []
    original_lookup = jaccard_join.lookup

    def lookup_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "lookup", lookup_spy)
    base_words = generate_random_words(rng, 100)
    rows = assign_random_ids(
        rng, [[*base_words, f"end{index}"] for index in range(500)]
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        [(i, 97, min(rows)[0]) for i, _ in rows],
    )
    # Each prefix has 24 shingles, so enumeration would produce 300 subsets.
    assert max(row_counts) <= 24 * len(rows)


def test_unmatched_small_sets_fall_back_to_subset_join(spark, monkeypatch):
    rng = random.Random(12)
    subset_counts = []
    original_subset_entries = jaccard_join._subset_entries

    def subset_entries_spy(*args):
        subsets_df = original_subset_entries(*args)
        subset_counts.append(subsets_df.count())
        return subsets_df

    monkeypatch.setattr(jaccard_join, "_subset_entries", subset_entries_spy)
    texts = [
        generate_random_words(rng, rng.randrange(6, 14), vocabulary=40)
        for _ in range(300)
    ]
    rows = assign_random_ids(
        rng,
        texts
        + [apply_random_edits(rng, text, 2, vocabulary=40) for text in texts[:100]],
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), 1), brute_force_cluster(rows, 1)
    )
    assert sum(subset_counts) > len(rows)


def test_verification_does_not_shuffle_sets_per_pair(spark, as_if_large):
    rng = random.Random(9)
    keys = [rng.getrandbits(63) for _ in range(600)]
    rows = [(doc_id, 400, keys[doc_id : doc_id + 400]) for doc_id in range(200)]
    pairs = [(left, right) for right in range(200) for left in range(right)]
    sets_df = create_df(spark, "doc_id bigint, size bigint, keys array<bigint>", rows)
    verified_df = jaccard_join._verified(
        create_df(spark, "left bigint, right bigint", pairs),
        sets_df,
        jaccard_join._JaccardThreshold(75),
    )
    assert_same_rows(
        verified_df,
        [(a, b, (400 - b + a) / (400 + b - a)) for a, b in pairs if b - a <= 57],
    )
    assert 0 < get_shuffle_bytes_written(verified_df) < 200 * len(pairs)


def test_overlaps_are_correct_when_pairs_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "_BLOCK_KEYS", 200)
    monkeypatch.setattr(overlaps, "_BLOCK_LOOKUPS", 4000)
    rng = random.Random(10)
    sets = {
        doc_id: set(rng.sample(range(-30, 30), rng.randrange(1, 30)))
        for doc_id in range(-20, 20)
    }
    pairs = [
        (left, right)
        for left in sets
        for right in sets
        if left < right and rng.random() < 0.4
    ]
    sets_df = create_df(
        spark,
        "doc_id bigint, size bigint, keys array<bigint>",
        [(i, len(s), [*s]) for i, s in sets.items()],
    )
    overlaps_df = overlaps.compute_overlaps(
        create_df(spark, "left bigint, right bigint", pairs), sets_df
    )
    assert_same_rows(
        overlaps_df,
        [(a, b, len(sets[a] & sets[b]), len(sets[a]) + len(sets[b])) for a, b in pairs],
    )


def test_postings_from_many_chunks_are_packed_into_one_row_per_bucket():
    chunks = (
        {"buckets": np.arange(300), "keys": np.full(300, chunk_id)}
        for chunk_id in range(100)
    )
    packed_batches = list(postings._pack_buffered(chunks, 300))
    assert sum(map(len, packed_batches)) == 300
    assert [
        keys.tolist() for (keys,) in postings._unpack_buckets(packed_batches, np.int64)
    ] == [list(range(100))] * 300


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(8), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one\t"),
        (6, "É a"),
        (7, "é a"),
        (8, "a b c d e f g"),
        (9, "a b c d e f g h"),
        (10, "a b c d"),
        (11, long_text),
        (12, long_text + " more"),
        (13, "x " * 9),
        (14, "x " * 5),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[7], (9, "a"), (None, "one")])
    )
    assert_same_rows(near_duplicate_groups(docs_df), brute_force_cluster(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 8, 10, 11, 13, None)],
    )


def test_size_boundary_minimizes_estimated_cost(spark):
    sets_df = create_df(
        spark,
        "prefix int, scan_cost bigint",
        [(1, 2), (3, 5), (4, 128), (9, 18), (80, 2560)],
    )
    assert choose_size_boundary(sets_df) == 4


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        brute_force_cluster(read_parquet_rows(sample_dir, "documents")),
    )
