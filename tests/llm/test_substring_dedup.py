import random

import pytest

from feedloom.llm import postings
from feedloom.llm.substring_dedup import find_difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_deduplicate(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = tokenize(text)
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = tokenize(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), " ".join(
            w for pos, w in enumerate(words) if pos not in removed_positions
        )


def deduplicate_and_verify(spark, rows, window=50, **kwargs):
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(tokenize(row.text)))
        for row in result
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, window))
    assert all(
        sum(span.n_words for span in row.removed) == row.n_removed for row in result
    )
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize(
    "period, size", [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_is_complete_and_minimal(period, size):
    cover = find_difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_match_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for left_offset in range(31):
        for right_offset in range(31):
            for length in (49, 50):
                passage = generate_random_words(rng, length)
                for offset in (left_offset, right_offset):
                    rows.append(
                        (
                            len(rows),
                            " ".join(
                                generate_random_words(rng, offset)
                                + passage
                                + generate_random_words(rng, rng.randrange(3))
                            ),
                        )
                    )
    assert (
        sum(row.n_removed > 0 for row in deduplicate_and_verify(spark, rows).values())
        == 31 * 31
    )


@pytest.mark.parametrize("window, period", [(50, 31), (8, 7), (3, 1)])
def test_overlapping_and_frequent_passages_match_brute_force(
    spark, as_if_large, monkeypatch, window, period
):
    monkeypatch.setattr(postings, "_BUCKET_POSTINGS", 500)
    rng = random.Random(window)
    frequent_passage = generate_random_words(rng, 70)
    base_texts = [generate_random_words(rng, 200, vocabulary=5) for _ in range(20)]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), 3)[rng.randrange(60) :]
        + frequent_passage * (n % 3 == 0)
        for n in range(400)
    ]
    deduplicate_and_verify(
        spark,
        [
            (doc_id, " ".join(text))
            for doc_id, text in zip(rng.sample(range(-(2**40), 2**40), 400), texts)
        ],
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage, other_passage, long_text = (
        " ".join(generate_random_words(rng, length)) for length in (60, 60, 400_000)
    )
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, f"{passage} {passage}"),
        (4, f"{passage} {passage}"),
        (5, f"ünï code\t\n{passage}\r\n end"),
        (5, other_passage),
        (6, passage.upper()),
        (7, passage),
        (8, other_passage),
        (9, long_text),
        (10, long_text[1000:9000]),
        (11, "x" * 1_000_000),
        (12, "a " * 500),
        (13, "a " * 50),
    ]
    result = deduplicate_and_verify(spark, rows)
    assert result[None].text == passage


def test_preserves_whitespace_around_removed_passages(spark):
    rows = [(1, "a b c"), (2, "x\n\na b  c\ty a b c")]
    result = remove_repeated_passages(
        documents(spark, rows), window=3, period=2
    ).filter("doc_id = 2")
    assert collect_rows(result, "text", "removed.first_word") == [("x\n\n\ty ", [1, 5])]


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), window=10)
