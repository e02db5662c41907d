"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Odd multipliers with well-mixed bits. Each one gives an independent hash function for n-grams.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts: text i has ``counts[i]`` words starting at index ``firsts[i]``.

    ``starts`` and ``ends`` are each word's byte offsets within its own text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of every sliding window of ``width`` words."""
        return enumerate_counts(np.maximum(self.counts - width + 1, 0))

    def window_keys(
        self,
        text_indices: np.ndarray,
        word_offsets: np.ndarray,
        width: np.ndarray | int,
        multiplier: int = HASH_MULTIPLIERS[0],
    ) -> np.ndarray:
        """Compute each window's polynomial rolling hash from the difference of two prefix sums."""

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), base, np.uint64))

        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(self.hashes * compute_powers(multiplier)),
            ]
        )
        window_starts = self.firsts[text_indices] + word_offsets
        inverse_powers = compute_powers(pow(multiplier, -1, 1 << 64))[window_starts]
        return mix64(
            (prefix_sums[window_starts + width] - prefix_sums[window_starts])
            * inverse_powers
        ).view(np.int64)


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize UTF-8 texts on ASCII whitespace (space, and tab through carriage return) and hash each word."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_bounds = np.searchsorted(starts, text_starts)

    def hash_blocks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (word_ends - offsets).view(np.uint64)
        blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]
        blocks <<= np.uint64(8) * (
            np.uint64(8) - np.minimum(remaining_bytes, np.uint64(8))
        )
        return mix64(mix64(blocks) + remaining_bytes * np.uint64(HASH_MULTIPLIERS[0]))

    # A word's hash is the sum over its 8-byte blocks, each mixed with its distance from the end of the word.
    hashes = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    word_indices, block_indices = enumerate_counts(
        (ends[long_words] - starts[long_words] - 1) // 8
    )
    tail_hashes = hash_blocks(
        starts[long_words][word_indices] + 8 * (block_indices + 1),
        ends[long_words][word_indices],
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, np.flatnonzero(block_indices == 0)
    )

    counts = np.diff(text_bounds)
    text_offsets = np.repeat(text_starts[:-1], counts)
    return TokenizedTexts(
        hashes, starts - text_offsets, ends - text_offsets, text_bounds[:-1], counts
    )
