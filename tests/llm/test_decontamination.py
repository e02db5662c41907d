import random
import re

import pytest

from feedloom.llm import decontamination
from feedloom.llm.corpus import CORPUS_SCHEMAS
from feedloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contamination,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def items(spark, rows):
    return create_df(spark, CORPUS_SCHEMAS["benchmark"], rows)


def get_shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_partial_quotes_match_brute_force(
    spark, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    template = generate_random_words(rng, 9)
    questions = [
        template * (n % 2) + generate_random_words(rng, rng.randrange(5, 120))
        for n in range(60)
    ]
    benchmark = [(n, " ".join(words)) for n, words in enumerate(questions)]
    quotes = (
        apply_random_edits(rng, rng.choice(questions), rng.randrange(7))
        for _ in range(500)
    )
    rows = [
        (n, " ".join(template + generate_random_words(rng, rng.randrange(300)) + quote))
        for n, quote in enumerate(quotes)
    ]

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in benchmark}
    scores = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingles_by_item.items()
    ]
    assert sum(0.6 < containment < 0.75 for *_, containment in scores) > 20
    matches_df = find_contamination(documents(spark, rows), items(spark, benchmark))
    assert_same_rows(
        collect_rows(matches_df, "doc_id", "item_id", "containment"),
        (row for row in scores if row[2] >= 0.75),
    )


def test_handles_edge_case_rows(spark):
    question = "What is the capital of the made-up country Élan?"
    filler = " ".join(generate_random_words(random.Random(1), 200_000))
    benchmark_df = items(
        spark,
        [
            (1, question),
            (1, question),
            (None, "Say yes"),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    contaminated = [
        (1, f"{filler} {question} {filler}"),
        (2, question.upper().replace(" ", "!! ")),
        (3, "say, yes"),
    ]
    contaminated += [(4, question), (4, question), (None, question)]
    clean = [
        (4, "another text"),
        (None, "clean"),
        (5, None),
        (6, ""),
        (7, "?!"),
        (8, "they say yes"),
        (9, filler),
    ]
    docs_df = with_conflicting_columns(documents(spark, contaminated + clean))

    expected = [(doc_id, True, 1, 1.0) for doc_id, _ in contaminated] + [
        (doc_id, False, 0, 0.0) for doc_id, _ in clean
    ]
    assert_same_rows(mark_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(collect_rows(clean_df, "doc_id", "text"), clean)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d e f")]), items(spark, [])
        ).count()
        == 1
    )
