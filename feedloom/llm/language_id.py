"""Identify languages by combining evidence from the text, the HTML markup and the URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | suffix, domain, host)

Each text's likelihoods are first normalized into soft votes. The other two factors are estimated from
the votes summed by group, so the reliability of a declared language or a suffix is learned from the
corpus. The prior is smoothed hierarchically (corpus, suffix, domain, host), so a host with few rows
backs off to its domain. A row's own vote is excluded from its groups (leave-one-out).
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from feedloom.execution import evaluate_once
from feedloom.llm.corpus import document_key, checkpoint_to_parquet, saved, anti_join
from feedloom.llm.language_model import UNDETERMINED, LanguageModel
from feedloom.operators.joins import lookup

# Top-level domains, grouped by the language that most of their sites use.
_SUFFIXES_BY_LANGUAGE = {
    "en": "uk us au nz ie gov edu",
    "de": "de at li",
    "fr": "fr mc sn ci",
    "es": "es mx ar cl pe ve uy ec",
    "pt": "pt br",
    "it": "it",
    "nl": "nl",
    "pl": "pl",
    "sv": "se",
    "da": "dk",
    "cs": "cz",
    "el": "gr",
    "tr": "tr",
    "ru": "ru",
    "ja": "jp",
    "ko": "kr",
    "zh": "cn tw",
    "vi": "vn",
}
SUFFIX_LANGUAGES = {
    suffix: code
    for code, suffixes in _SUFFIXES_BY_LANGUAGE.items()
    for suffix in suffixes.split()
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:co|com|org|net|gov|edu|ac)(?=\.[a-z]{2}$))?\.[a-z][^.]*)$"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)

# Assumed probability that a declaration or a suffix gives the correct language, before any votes are counted.
_INITIAL_TRUST = 0.7

# Weight of the uniform distribution mixed into each prior, so that a text can override even a unanimous group.
_DOUBT = 0.01


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if it has none."""
    return _extract_or_null(lower(url), _HOST_PATTERN)


def extract_declared_language(html: Column | str) -> Column:
    """Return the language code from a page's ``lang`` attribute or content-language tag, or null if absent."""
    return lower(
        coalesce(
            *(
                _extract_or_null(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _with_softmax(rows: DataFrame, output_col: str, logits: Column) -> DataFrame:
    """Add the softmax of ``logits`` as ``output_col``, evaluating each step once per row."""
    values = col(output_col)
    return (
        rows.withColumn(output_col, evaluate_once(logits))
        .withColumn("scale", evaluate_once(array_max(values)))
        .withColumn(
            output_col,
            evaluate_once(transform(values, lambda value: exp(value - col("scale")))),
        )
        .withColumn("scale", evaluate_once(_array_sum(values)))
        .withColumn(
            output_col,
            evaluate_once(transform(values, lambda value: value / col("scale"))),
        )
        .drop("scale")
    )


class _LanguageVotes:
    """Per-group vote totals and the smoothed distributions over ``classes`` derived from them."""

    def __init__(self, row_votes: DataFrame, classes: list[str], strength: float):
        self._classes = classes
        self._strength = strength
        self._by_host = checkpoint_to_parquet(
            self._tally(
                row_votes.dropna(subset="votes"), "suffix", "domain", "host", "declared"
            )
        )
        votes = [
            (total or 0) + 1 for total in self._tally(self._by_host).first()["votes"]
        ]
        self.corpus_prior = lit([total / sum(votes) for total in votes])

    def _tally(self, rows: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(col("votes")[index]) for index in range(len(self._classes)))
        return rows.groupBy(*keys).agg(array(*sums).alias("votes"))

    def attach(self, row_votes: DataFrame, row_id: list[str]) -> DataFrame:
        """Add the vote totals of each row's four groups, combined in a small lookup table so rows are joined once."""
        groups = group_votes = self._by_host.drop("votes")
        unpivoted = self._by_host.unpivot(
            "votes", groups.columns, "level", "name"
        ).filter(col("name") != "")
        totals = checkpoint_to_parquet(self._tally(unpivoted, "level", "name"))
        for level in groups.columns:
            level_totals = (
                totals.filter(col("level") == level)
                .drop("level")
                .toDF(level, f"{level}_votes")
            )
            group_votes = lookup(
                group_votes,
                level_totals,
                level,
                "left",
                row_id=groups.columns,
                keys_like=groups,
            )
        group_votes = checkpoint_to_parquet(group_votes.drop("suffix", "domain"))
        return lookup(
            row_votes, group_votes, ["host", "declared"], "left", row_id=row_id
        )

    def leaning_to(self, language: Column) -> Column:
        """Return the corpus prior, biased towards ``language`` if it is a known language."""
        weight = when(language.isin(self._classes[1:]), _INITIAL_TRUST).otherwise(0.0)
        return zip_with(
            self.corpus_prior,
            lit(self._classes),
            lambda prior, label: (1 - weight) * prior
            + when(label == language, weight).otherwise(0.0),
        )

    def smoothed(self, level: str, parent: Column) -> Column:
        """Return a group's leave-one-out vote distribution, with ``strength`` pseudo-counts from ``parent``."""
        group_votes = col(f"{level}_votes")
        other_votes = zip_with(
            group_votes, "votes", lambda total, own: greatest(total - own, lit(0.0))
        )
        total_weight = col(f"{level}_rows") - 1 + self._strength
        probs = zip_with(
            other_votes,
            parent,
            lambda votes, prior: (votes + self._strength * prior) / total_weight,
        )
        return coalesce(probs, parent)

    def log(self, distribution: Column) -> Column:
        return transform(
            distribution,
            lambda prob: F.log((1 - _DOUBT) * prob + _DOUBT / len(self._classes)),
        )


@saved
def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    key: Mapping[str, Column],
    *,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
    strength: float = 5.0,
) -> DataFrame:
    """Return each row's ``key`` columns, ``language``, ``confidence``, ``accepted`` and ``text_language``.

    ``rows`` must have a ``text`` column; ``host`` and ``declared`` supply the other evidence, any of
    which may be null. ``strength`` is the weight of a group's parent prior, measured in rows.
    ``text_language`` is the prediction from the text alone.

    The language is ``und``, and the row is not accepted, if its text is null, has no letters or
    resembles none of the model's languages. Ties go to the first language code. Duplicate rows are
    each classified and each contribute a vote. Other columns are ignored.
    """
    classes = [UNDETERMINED, *model.languages]
    host, declared = (
        coalesce(lower(lit(column).cast("string")), lit(""))
        for column in (host, declared)
    )
    scored = rows.select(
        struct(*(column.alias(name) for name, column in key.items())).alias("key"),
        regexp_extract(host, r"\.([a-z][^.]*)$", 1).alias("suffix"),
        regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        host.alias("host"),
        declared.alias("declared"),
        array_prepend(model.log_likelihoods(rows.sparkSession, "text"), 0.0).alias(
            "text_logs"
        ),
    )
    row_votes = checkpoint_to_parquet(_with_softmax(scored, "votes", col("text_logs")))
    evidence = _LanguageVotes(row_votes, classes, strength)

    joined = evidence.attach(row_votes, ["key"])
    for level in ("suffix", "domain", "host", "declared"):
        joined = joined.withColumn(
            f"{level}_rows", evaluate_once(_array_sum(col(f"{level}_votes")))
        )
    suffix_map = map_from_arrays(
        lit(list(SUFFIX_LANGUAGES)), lit(list(SUFFIX_LANGUAGES.values()))
    )
    joined = joined.withColumn(
        "prior",
        evaluate_once(evidence.leaning_to(try_element_at(suffix_map, col("suffix")))),
    )
    for level in ("suffix", "domain", "host"):
        joined = joined.withColumn(
            "prior", evaluate_once(evidence.smoothed(level, col("prior")))
        )
    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    given_declared = evidence.smoothed("declared", evidence.leaning_to(col("declared")))
    markup_logits = zip_with(
        evidence.log(given_declared),
        evidence.log(evidence.corpus_prior),
        lambda a, b: a - b,
    )
    metadata_logits = zip_with(
        markup_logits, evidence.log(col("prior")), lambda a, b: a + b
    )
    joined = _with_softmax(
        joined, "posterior", zip_with("text_logs", metadata_logits, lambda a, b: a + b)
    )

    def predict_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col)).cast("int")
        return coalesce(element_at(lit(classes), position), lit(UNDETERMINED))

    language = predict_language("posterior")
    confidence = coalesce(array_max("posterior"), lit(0.0))
    return joined.select(
        "key.*",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
        predict_language("votes").alias("text_language"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.65,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` accepted as one of the ``wanted`` languages (by default, any in the model).

    All columns are preserved, and a document's ``source`` is used as its host. A model with no
    languages cannot classify, so every row is kept.
    """
    if not model.languages:
        return docs
    key = document_key()
    predictions = identify_languages(
        docs, model, key, host=col("source"), min_confidence=min_confidence
    )
    should_keep = col("accepted") & col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    return anti_join(
        docs, checkpoint_to_parquet(predictions.filter(~should_keep).select(*key)), key
    )
