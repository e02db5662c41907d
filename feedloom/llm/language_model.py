"""A naive Bayes model over hashed byte trigrams that scores a text's likelihood in each language."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from feedloom.execution import map_batches
from feedloom.llm.batches import apply_text_udf, encode_utf8

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS

# Fraction of each language's probability mass that is spread uniformly, to cover trigrams unseen in training.
_SMOOTHING = 0.05

# Non-letter ASCII bytes are treated as word separators.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _extract_features(content: bytes) -> np.ndarray:
    """Return the hash of the trigram centred on each byte of the lower-cased words."""
    lowered = (
        content.lower()
        if content.isascii()
        else content.decode(errors="replace").lower().encode()
    )
    data = np.frombuffer(b" %b  " % lowered.translate(_LETTER_BYTES), np.uint8)
    trigrams = np.ndarray(len(lowered), "<u4", data, strides=(1,))[
        data[1:-2] != 32
    ] & np.uint32(0xFFFFFF)
    return (trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)).astype(
        np.intp
    )


class LanguageModel(NamedTuple):
    """A trained model. ``weights`` has one row per language: each feature's log odds against a uniform baseline."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the full text's log odds against the baseline for each language, or null if it has no letters."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def score(content: bytes) -> list[float] | None:
            features = _extract_features(content)
            # Each byte appears in three trigrams, so divide by three to avoid triple-counting.
            return (
                [float(row.take(features).sum()) / 3 for row in broadcast_weights.value]
                if len(features)
                else None
            )

        return apply_text_udf(text, lambda: score, "array<double>")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            np.add.at(counts[language], _extract_features(text.as_py()), 1)
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "cell": language * _FEATURES + feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def train_language_model(
    labelled: DataFrame, documents_per_language: int = 5_000, max_languages: int = 200
) -> LanguageModel:
    """Train on the full ``text`` of a sample of about ``documents_per_language`` rows per ``lang``.

    Sampling is based on a hash of the text, so it is deterministic. The model covers the ``max_languages``
    most frequent labels and uses 256 kB for each. Rows without a label or a text are ignored; if no
    rows remain, the model has no languages.
    """
    rows = labelled.select("lang", "text").filter(col("lang") != UNDETERMINED)
    top_languages = (
        rows.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_languages)
    )
    doc_counts = dict(sorted(top_languages.collect()))
    feature_counts = np.zeros((len(doc_counts), _FEATURES))
    if doc_counts:
        language_index = (
            array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
        )
        is_sampled = (
            pmod(xxhash64("text"), get(lit(list(doc_counts.values())), language_index))
            < documents_per_language
        )
        sample = rows.filter(is_sampled).select(
            language_index.alias("language"), encode_utf8("text").alias("text")
        )
        cell_counts = (
            map_batches(sample, _count_features, "cell bigint, count bigint")
            .groupBy("cell")
            .sum("count")
        )
        np.put(
            feature_counts,
            *(column.to_numpy() for column in cell_counts.toArrow().columns),
        )
    totals = feature_counts.sum(axis=1)
    feature_probs = feature_counts[totals > 0] / totals[totals > 0, None]
    weights = np.log((1 - _SMOOTHING) * _FEATURES * feature_probs + _SMOOTHING).astype(
        np.float32
    )
    return LanguageModel(
        tuple(label for label, total in zip(doc_counts, totals) if total), weights
    )
