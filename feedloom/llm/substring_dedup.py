"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences cover every residue.
Whenever two documents share a window, at any offset, one of its first ``period`` words therefore lies
on a cover position in both. An anchor is the hash of the ``window - period + 1`` words starting at such
a position. With the default period, only 6 of every 31 positions are hashed and shuffled, and no match is missed.

Each shared anchor is then extended to every full window that contains it, and those windows are
grouped by key as well. Grouping instead of generating pairs keeps the cost linear, even for a
passage that appears in a third of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.execution import map_batches
from feedloom.llm.batches import build_list_array, split_batches, encode_utf8
from feedloom.llm.corpus import checkpoint_to_parquet, saved
from feedloom.llm.postings import KeyFrequencyIndex, Postings, row_keys
from feedloom.llm.words import HASH_MULTIPLIERS, TokenizedTexts, split_words

# The brute-force search for a cover takes under a second up to this period.
_MAX_PERIOD = 37


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo ``period``."""
    sizes = count(math.isqrt(period - 1))
    candidates = (
        (0, *rest) for size in sizes for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _is_in_row_list(
    key_lists: pa.ListArray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Check whether each key is in its row's list."""
    composite_keys = row_keys(
        pc.list_parent_indices(key_lists).to_numpy(),
        pc.list_flatten(key_lists).to_numpy(),
    )
    return row_keys(rows, keys).isin(composite_keys)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas)[:length] > 0


@dataclass(frozen=True)
class _SubstringMatcher:
    """Matching steps that run on chunks of documents. The ``keys`` column holds the previous step's matches."""

    window: int
    period: int

    @cached_property
    def _on_cover(self) -> np.ndarray:
        return np.isin(np.arange(self.period), find_difference_cover(self.period))

    def _anchors(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = self.window - self.period + 1
        rows, positions = words.windows(width)
        is_anchor = self._on_cover[positions % self.period]
        rows = rows[is_anchor]
        positions = positions[is_anchor]
        return rows, positions, words.window_keys(rows, positions, width)

    def anchors(self, chunk: pa.RecordBatch) -> Postings:
        rows, _, keys = self._anchors(split_words(chunk["text"].to_pylist()))
        return Postings(rows, keys, keys)

    def extensions(self, chunk: pa.RecordBatch) -> Postings:
        """Return postings for the full windows that contain a shared anchor.

        Buckets are assigned by a second hash, so a false match requires a collision in both the bucket
        and the 64-bit key. The per-window collision probability therefore does not grow with the corpus.
        """
        words = split_words(chunk["text"].to_pylist())
        rows, positions, keys = self._anchors(words)
        is_shared = _is_in_row_list(chunk["keys"], rows, keys)
        offsets, positions = words.firsts[rows[is_shared]], positions[is_shared]
        mask = _coverage_mask(
            offsets + np.maximum(positions - self.period + 1, 0),
            offsets + positions + 1,
            len(words.hashes),
        )
        rows, positions = words.windows(self.window)
        is_candidate = mask[words.firsts[rows] + positions]
        rows, positions = rows[is_candidate], positions[is_candidate]
        return Postings(
            rows,
            *(
                words.window_keys(rows, positions, self.window, factor)
                for factor in HASH_MULTIPLIERS
            ),
        )

    def _repeated_words(
        self, words: TokenizedTexts, duplicate_keys: pa.ListArray
    ) -> np.ndarray:
        rows, positions = words.windows(self.window)
        has_duplicates = duplicate_keys.is_valid().to_numpy(zero_copy_only=False)[rows]
        rows = rows[has_duplicates]
        positions = positions[has_duplicates]
        is_duplicate = _is_in_row_list(
            duplicate_keys, rows, words.window_keys(rows, positions, self.window)
        )
        starts = (words.firsts[rows] + positions)[is_duplicate]
        return _coverage_mask(starts, starts + self.window, len(words.hashes))

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            texts = chunk["text"].to_pylist()
            words = split_words(texts)
            removed = np.flatnonzero(self._repeated_words(words, chunk["keys"]))
            row_indices = np.searchsorted(words.firsts, removed, side="right") - 1
            is_start = np.diff(removed + row_indices, prepend=-2) > 1
            rows = row_indices[is_start]
            first_words = removed[is_start]
            last_words = removed[np.roll(is_start, -1)]
            spans = pa.StructArray.from_arrays(
                [first_words - words.firsts[rows], last_words - first_words + 1],
                ["first_word", "n_words"],
            )
            byte_ranges = np.column_stack(
                [words.starts[first_words], words.ends[last_words]]
            )
            affected_rows, span_offsets = np.unique(rows, return_index=True)
            for row, row_ranges in zip(
                affected_rows, np.split(byte_ranges, span_offsets[1:])
            ):
                bounds = [0, *row_ranges.ravel().tolist(), None]
                texts[row] = b"".join(
                    texts[row][start:end]
                    for start, end in zip(bounds[::2], bounds[1::2])
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": pa.array(texts, pa.binary()),
                    "n_words": words.counts,
                    "n_removed": np.bincount(row_indices, minlength=len(texts)),
                    "removed": build_list_array(spans, rows, len(texts)),
                }
            )


_DEDUPED_SCHEMA = """
    doc_id bigint, text binary, n_words bigint, n_removed bigint,
    removed array<struct<first_word: bigint, n_words: bigint>>
"""


@saved
def _find_duplicate_windows(texts: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Return each ``doc_id`` with the ``keys`` of its windows that also occur in an earlier document."""
    shared_anchors = checkpoint_to_parquet(
        KeyFrequencyIndex(texts, matcher.anchors).shared().select("doc_id", "keys")
    )
    candidate_docs = checkpoint_to_parquet(texts.join(shared_anchors, "doc_id"))
    return (
        KeyFrequencyIndex(candidate_docs, matcher.extensions)
        .shared(only_repeats=True)
        .select("doc_id", "keys")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are runs of non-whitespace characters, compared without normalization. The result has one row
    per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words`` before
    removal, ``n_removed``, and the ``removed`` spans. ``period`` affects only performance: a longer
    period gives fewer anchors, but they are shorter and match by chance more often.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are
    kept. Rows with a null id are excluded from matching. Other columns are ignored.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window's length, and at most {_MAX_PERIOD}"
        )
    matcher = _SubstringMatcher(window, period)
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    duplicate_windows = _find_duplicate_windows(texts.dropna(subset="doc_id"), matcher)
    deduplicated = map_batches(
        texts.join(duplicate_windows, "doc_id", "left"), matcher.cut, _DEDUPED_SCHEMA
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
