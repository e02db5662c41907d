import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
    text_digest,
)
from tests.llm.corpus import documents, with_conflicting_columns, tokenize
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "a b"),
    (5, "ab"),
    (6, "a\nb"),
    (7, "a b"),
    (8, "A b"),
    (9, "twin"),
    (9, "twin"),
    (None, "twin"),
    (None, "lone"),
    (10, "😀 😀"),
    (11, "😀😀  "),
    (-1, "long " * 300_000),
]


def brute_force_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256("".join(tokenize(text)).encode()).digest()].append(
            (doc_id, text)
        )
    for digest, members in groups.items():
        members.sort(
            key=lambda member: (-len(member[1] or ""), member[0] is None, member[0])
        )
        for rank, member in enumerate(members):
            yield member, (member[0], members[0][0], len(members), rank == 0, digest)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    texts = [
        (
            "hot" + " " * rng.randrange(3)
            if rng.random() < 1 / 3
            else f"t {rng.randrange(900)}"
        )
        for _ in range(3000)
    ]
    return EDGE_CASE_ROWS + list(enumerate(texts, 100))


@pytest.mark.parametrize("counters", [8, 10_000])
def test_mark_duplicates_matches_brute_force_regardless_of_broadcast_size(
    spark, as_if_large, skewed, counters
):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, skewed)), counters
    )
    assert_same_rows(
        marked_df, (marked_row for _, marked_row in brute_force_deduplicate(skewed))
    )


@pytest.mark.parametrize("counters", [8, 10_000])
def test_drop_duplicates_keeps_one_full_row_per_group(spark, skewed, counters):
    docs_df = with_conflicting_columns(documents(spark, skewed))
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        (row for row, marked_row in brute_force_deduplicate(skewed) if marked_row[3]),
    )


def test_finds_frequent_digest_with_few_counters(spark, skewed):
    digests_df = documents(spark, skewed).select(text_digest("text").alias("digest"))
    frequent_digests = collect_rows(
        find_frequent_digests(digests_df, 16).select(F.hex("digest"))
    )
    assert (hashlib.sha256(b"hot").hexdigest().upper(),) in frequent_digests and len(
        frequent_digests
    ) <= 16
