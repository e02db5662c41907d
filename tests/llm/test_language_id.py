import random

import pytest
from pyspark.sql.functions import col, pmod, substring, xxhash64

from feedloom.llm.corpus import read_corpus
from feedloom.llm.language_id import (
    extract_declared_language,
    filter_by_language,
    extract_host,
    identify_languages,
)
from feedloom.llm.language_model import train_language_model
from feedloom.llm.queries import languages
from tests.llm.corpus import documents, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

# Two synthetic languages share one word, so that word alone is ambiguous.
SHARED_WORD = "taxi"
WORDS_BY_LANGUAGE = {
    "de": f"zug berg kalt {SHARED_WORD}",
    "fr": f"eau mont vide {SHARED_WORD}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(0, text, lang) for lang, text in WORDS_BY_LANGUAGE.items()])
    )


def predict_languages(spark, model, rows):
    input_df = with_conflicting_columns(
        create_df(spark, "name string, text string, site string, tag string", rows)
    )
    result_df = identify_languages(
        input_df, model, {"name": col("name")}, host=col("site"), declared=col("tag")
    )
    return {row.name: row for row in result_df.collect()}


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    is_held_out = pmod(xxhash64(substring("text", 1, 20)), 2) == 0
    trained_model = train_language_model(
        docs_df.filter(~is_held_out), documents_per_language=40
    )
    predictions = identify_languages(
        docs_df.filter(is_held_out),
        trained_model,
        {"lang": col("lang")},
        host=col("source"),
    ).collect()
    assert sum(
        row.language == row.lang and row.accepted for row in predictions
    ) >= 0.98 * len(predictions)


def test_page_language_matches_url_path(spark, sample_dir):
    predictions = dict(
        collect_rows(
            languages(spark, sample_dir).dropna(subset="page_id"), "page_id", "language"
        )
    )
    expected = {
        page_id: url.split("/")[3]
        for page_id, url, _ in read_parquet_rows(sample_dir, "pages")
    }
    assert sum(
        predictions[page_id] == code for page_id, code in expected.items()
    ) >= 0.98 * len(expected)


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, as_if_large, model
):
    background_rows = [
        (None, WORDS_BY_LANGUAGE[lang], f"{lang}.both.com")
        for lang in WORDS_BY_LANGUAGE
        for _ in range(30)
    ]
    background_rows += [
        (None, WORDS_BY_LANGUAGE[lang], f"www.{lang}-shop.co.uk")
        for lang in WORDS_BY_LANGUAGE
        for _ in range(30)
    ]
    cases = {
        ("host", SHARED_WORD, "FR.both.com"): "fr",
        ("other host", SHARED_WORD, "de.both.com"): "de",
        ("domain", SHARED_WORD, "new.fr-shop.co.uk"): "fr",
        ("other domain", SHARED_WORD, "new.de-shop.co.uk"): "de",
        ("suffix", SHARED_WORD, "unseen.fr"): "fr",
        ("other suffix", SHARED_WORD, "unseen.at"): "de",
        ("markup", SHARED_WORD, None, "fr"): "fr",
        (
            "clear text",
            " ".join([WORDS_BY_LANGUAGE["fr"]] * 3),
            "de.both.com",
            "de",
        ): "fr",
    }
    predictions = predict_languages(
        spark, model, [*background_rows, *cases, ("no clue", SHARED_WORD)]
    )
    assert {
        case: (predictions[case[0]].language, predictions[case[0]].accepted)
        for case in cases
    } == {case: (language, True) for case, language in cases.items()}
    assert not predictions["no clue"].accepted and predictions[
        "no clue"
    ].confidence == pytest.approx(0.5, abs=0.02)
    assert predictions["no clue"].text_language == "de"


def test_handles_edge_case_rows(spark, model):
    noise = "".join(random.Random(0).choices("cfhjpqswy ", k=500))
    valid_rows = [
        (1, WORDS_BY_LANGUAGE["de"]),
        (1, WORDS_BY_LANGUAGE["de"]),
        (None, WORDS_BY_LANGUAGE["fr"]),
        (2, (WORDS_BY_LANGUAGE["fr"].upper() + "!! ") * 50_000),
    ]
    invalid_rows = [
        (1, ""),
        (None, None),
        (3, "12 ... 34"),
        (4, "日本語のテキスト"),
        (5, noise),
    ]
    docs_df = with_conflicting_columns(documents(spark, valid_rows + invalid_rows))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), valid_rows)
    assert_same_rows(
        collect_rows(
            filter_by_language(docs_df, model, wanted=["de"]), "doc_id", "text"
        ),
        valid_rows[:2],
    )


def test_model_without_labelled_text_predicts_undetermined_and_keeps_all_rows(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None, "en")])
    empty_model = train_language_model(docs_df)
    assert (
        predict_languages(spark, empty_model, [("any", "some text")])["any"].language
        == "und"
    )
    assert filter_by_language(docs_df, empty_model).count() == 2


def test_extracts_host_from_url_and_declared_language_from_html(spark):
    cases = {
        (
            "https://Me:pw@WWW.Shop.example.:8080/a?b",
            '<!doctype html><HTML dir=ltr LANG="de-AT">',
        ): ("www.shop.example", "de"),
        (
            "//cdn.example#x",
            "<html><meta content='FR' http-equiv='Content-Language'><p lang=es>",
        ): ("cdn.example", "fr"),
        ("no address", '<html lang="default">'): (None, None),
        (None, None): (None, None),
    }
    metadata_df = create_df(spark, "url string, html string", cases).select(
        extract_host("url"), extract_declared_language("html")
    )
    assert collect_rows(metadata_df) == list(cases.values())
