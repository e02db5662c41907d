"""Edge case tests for column expressions."""

import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, collate, lit

from feedloom.functions.conversions import is_email, to_date, to_integer
from feedloom.functions.keywords import complaint_type, keyword_tone
from feedloom.functions.periods import month_label, month_number, month_start, utc_day
from feedloom.functions.ratings import clamp, rating_label, rounded_ratio, sentiment
from feedloom.functions.text import WHITESPACE, fingerprint, fold, strip, words
from tests.support import create_df

VALUE = "value"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def check_cases(expression, cases: dict, value_type: str = "string") -> None:
        input_df = create_df(
            spark, f"{VALUE} {value_type}", [(case,) for case in cases]
        )
        actual = [row[0] for row in input_df.select(expression(col(VALUE))).collect()]
        assert dict(zip(cases, actual)) == cases

    return check_cases


def test_strip_matches_python_strip(check):
    texts = ["", "a", "~x~", "é ", " é", "a  b", "\N{ZERO WIDTH SPACE}a", WHITESPACE]
    texts += [text for space in WHITESPACE for text in (f"{space}a", f"a{space}")]
    check(strip, {text: text.strip() for text in texts} | {None: None})


def test_fold_normalizes_case_and_accents_but_preserves_whitespace_and_vowel_signs(
    check,
):
    variants = ["Café", "CAFÉ", "cafe\N{COMBINING ACUTE ACCENT}", "CAFE"]
    unchanged = ["a ", "a\N{NO-BREAK SPACE}b", "कु", "👍", "", None]
    check(fold, dict.fromkeys(variants, "cafe") | {text: text for text in unchanged})
    check(fold, {"Straße": "strasse", "Việt": "viet", "ЁЛКА": "елка", "İ": "i"})


def test_fold_matches_unicode_collation_for_letters(spark):
    pairs = [
        ("STRAẞE", "straße"),
        ("Łódź", "Lodz"),
        ("Søren", "Soren"),
        ("Đà", "da"),
        ("Œuf", "oeuf"),
        ("ΟΔΟΣ", "οδός"),
    ]
    pairs += [("한", "하"), ("か", "き"), ("कु", "क"), ("a", "b")]
    # Exclude Cyrillic short i: the collation treats it as a distinct letter, while fold treats it as accented.
    letters = {
        chr(code)
        for code in (
            *range(0xC0, 0x500),
            *range(0x1E00, 0x1F80),
            *range(0x3041, 0x30FB),
        )
    } - set("йЙ")
    for letter in filter(str.isalpha, [*letters, *map(chr, range(0xAC00, 0xD7A4, 13))]):
        decomposed = unicodedata.normalize("NFD", letter)
        pairs += [
            (letter, decomposed),
            (letter, decomposed[0]),
            (letter, letter.lower()),
        ]
    pairs_df = create_df(spark, "a string, b string", pairs)
    is_collation_match = collate("a", "UNICODE_CI_AI") == collate("b", "UNICODE_CI_AI")
    assert (
        pairs_df.filter((fold("a") == fold("b")) != is_collation_match).collect() == []
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("a", None),
        (None, "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    fingerprints = create_df(spark, "a string, b string", pairs * 2).select(
        *fingerprint(col("a"), col("b"))
    )
    assert len(set(fingerprints.collect())) == len(pairs)


def test_words_tokenizes_on_non_letters(check):
    check(
        words,
        {
            "Don't buy: 2x TRÈS плохо!": ["don", "t", "buy", "x", "très", "плохо"],
            "12": [],
            None: None,
        },
    )
    check(lambda text: words(text, 4), {"the late one": ["late"]})


def test_to_integer_accepts_only_optional_sign_and_ascii_digits(check):
    invalid = ["", "4.0", "1_0", "٣", "4\n", " 4", "--4", str(2**63)]
    check(
        to_integer,
        {"+4": 4, "-04": -4, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys(invalid),
    )
    check(lambda text: to_integer(text, "tinyint"), {"127": 127, "128": None})


def test_to_date_returns_null_for_invalid_dates(check):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-13-01",
        "0000-01-01",
        "24-01-01",
        "2024-01-01T00",
        "01/05/2024",
    ]
    check(
        to_date,
        {"2024-1-5": date(2024, 1, 5), "1582-10-10": date(1582, 10, 10)}
        | dict.fromkeys(invalid),
    )


def test_email_validation(check):
    invalid = [
        "a@b",
        "a@.c",
        "a@b.",
        "@b.c",
        "a@b@c.d",
        "a\N{EM SPACE}b@c.d",
        "a@b.c\n",
    ]
    check(
        is_email, {"a@b.example": True, "é@b..c": True} | dict.fromkeys(invalid, False)
    )


def test_rounding_is_exact_and_half_away_from_zero(check):
    check(
        lambda total: rounded_ratio(total, lit(200), 2),
        {201: 1.01, -201: -1.01, 799: 4.0},
        "bigint",
    )
    check(
        lambda count: rounded_ratio(lit(795), count, 2), {199: 3.99, 0: None}, "bigint"
    )


def test_out_of_range_and_null_ratings(check):
    check(clamp, {-1: 1, 3: 3, 10: 5, None: None}, "tinyint")
    check(
        sentiment,
        {10: "Positive", 3: "Neutral", 0: "Negative", None: "Negative"},
        "tinyint",
    )
    check(rating_label, {1: "Very Bad", 5: "Excellent", 6: "?", None: "?"}, "tinyint")


def test_keywords_match_substrings_in_priority_order(check):
    cases = {
        "late and damaged": "damaged",
        "chocolate": "late",
        "average": "average quality",
        "slów": None,
    }
    check(complaint_type, cases | {None: None})
    check(
        keyword_tone,
        {
            "good": "positive",
            "poor": "negative",
            "good but late": "mixed",
            None: "none",
        },
    )


def test_month_and_utc_day_boundaries(check):
    months = {
        date(2023, 12, 31): "2023-12",
        date(2024, 1, 1): "2024-01",
        date(1, 2, 3): "0001-02",
        None: None,
    }
    check(lambda day: month_label(month_start(month_number(day))), months, "date")
    timestamps = [
        datetime(2024, 5, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    check(
        utc_day, {timestamp: timestamp.date() for timestamp in timestamps}, "timestamp"
    )
