"""Detect credentials in text using known patterns and token efficiency.

A BPE vocabulary has long tokens for common strings. A random string matches none of them and splits
into tokens of one or two characters, so a low characters-per-token ratio identifies it regardless of
the issuing service. Digests and identifiers are also random but are not secrets, so they are
allowlisted by pattern before this check. Names and paths from source code are excluded too: they
tokenize poorly as a whole, but well once split into words.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from feedloom.llm.batches import apply_text_udf

# Finding kinds, in tie-break order for findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_TOKEN_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SECRET_NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.I,
)
_MIN_ASSIGNED_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Every finding except an assignment lies within a run of key characters at least this long.
_MIN_RUN_LENGTH = 20
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_RUN = re.compile(f"{_KEY_CHARACTER}{{{_MIN_RUN_LENGTH},}}")
_KEY_BYTES = bytes(bool(re.fullmatch(_KEY_CHARACTER, chr(byte))) for byte in range(256))

_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # digests
    | sha(?:1|256|384|512)-.+                               # subresource integrity
    | Qm[1-9A-HJ-NP-Za-km-z]{44} | bafy[a-z2-7]{55}         # content identifiers
    | (?:[A-Za-z]*[/_-])*(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?:[/_-][A-Za-z]*)*  # UUID
    | 0[0-9A-HJKMNP-TV-Z]{25}                               # ULID
    | [A-Z]{0,2}[0-9+/_-]+(?:[eE][+-]?[0-9]{1,3})?          # numbers, dates, account numbers
    | .*(?i:abcdefghij|0123456789).*                        # alphabets
    | [A-Z]?[a-z]+ | [A-Z]+                                 # one long word
    | [/_-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+|v[0-9]+)(?:[/_-]+|$))+  # words and numbers with separators
    """,
    re.VERBOSE,
)
_ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"(?i)(?:;base64,|\b(?:sha-?\d+|md5|h1|checksum|digest|etag)\W{1,4})$"
)
_PREFIX_CHARACTERS = 16

# Matches the parts of an identifier such as SSL_ERROR_WANT_X509_LOOKUP or parseHTTPDate2.
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_WORD_CHARACTERS_PER_TOKEN = 3
_MIN_WORD_FRACTION = 0.5

# BPE merging takes quadratic time, so long candidates are tokenized in segments of this many characters.
_SEGMENT_LENGTH = 256

Span = tuple[str, int, int, int]


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def characters_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    """Return the mean characters per token: about 1.4 for random alphanumerics, and 3 or more for words."""
    segments = (
        text[start : start + _SEGMENT_LENGTH]
        for start in range(0, len(text), _SEGMENT_LENGTH)
    )
    return len(text) / sum(
        len(encoding.encode_ordinary(segment)) for segment in segments
    )


def _is_made_of_words(text: str, encoding: tiktoken.Encoding) -> bool:
    """Check whether ``text`` consists mostly of parts that tokenize like words."""
    parts = [
        part.lower()
        for part in _NAME_PART.findall(text)
        if len(part) <= _SEGMENT_LENGTH
    ]
    token_counts = (len(encoding.encode_ordinary(f" {part}")) for part in parts)
    words = (
        part
        for part, count in zip(parts, token_counts)
        if len(part) >= _MIN_WORD_CHARACTERS_PER_TOKEN * count
    )
    return sum(map(len, words)) >= _MIN_WORD_FRACTION * len(text)


def _find_secret_spans(
    content: bytes, looks_random: Callable[[str], bool]
) -> Iterator[Span]:
    """Yield all findings in one text. Two byte-level prefilters skip the regex scans for most texts."""
    text = content.decode(errors="replace")
    content_lower = content.lower()
    if any(name in content_lower for name in _SECRET_NAMES):
        for match in _ASSIGNMENT.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield "assign", *match.span(), match.start(2)
    if b"\1" * _MIN_RUN_LENGTH in content.translate(_KEY_BYTES):
        for run in _RUN.finditer(text):
            start, end = run.span()
            for kind, pattern in _SECRET_PATTERNS.items():
                yield from (
                    (kind, *match.span(), match.start())
                    for match in pattern.finditer(text, start, end)
                )
            prefix = text[max(0, start - _PREFIX_CHARACTERS) : start]
            if not (
                _ALLOWLIST_PATTERN.fullmatch(run[0])
                or _ALLOWLIST_PREFIX_PATTERN.search(prefix)
            ) and looks_random(run[0]):
                yield "random", start, end, start


def scan_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_characters_per_token: float = 1.9,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in the full ``text``.

    Offsets are zero-based, end-exclusive and in code points. Findings are sorted by start, then kind:

    - ``assign``: a name such as ``password`` or ``api_key`` with a value of six or more characters,
      which begins at ``value_start``; for the other kinds, the whole span is the value;
    - ``access``: a cloud access key id;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: 20 or more key characters with a ratio below ``max_characters_per_token``, excluding
      digests, identifiers, names made of words, and single-case alphabetic strings.

    Findings of different kinds may overlap. Rows are scanned independently, including duplicates; null
    or empty text has no findings. An existing ``secrets`` column is replaced; other columns pass through.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def make_scanner() -> Callable[[bytes], list[Span]]:
        encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=_TOKEN_SPLIT,
            mergeable_ranks=vocabulary_bc.value,
            special_tokens={},
        )

        def looks_random(candidate: str) -> bool:
            is_below_threshold = (
                characters_per_token(candidate, encoding) < max_characters_per_token
            )
            return is_below_threshold and not _is_made_of_words(candidate, encoding)

        return lambda text: sorted(
            _find_secret_spans(text, looks_random),
            key=lambda span: (span[1], SECRET_KINDS.index(span[0])),
        )

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    )
    return docs.withColumn("secrets", apply_text_udf("text", make_scanner, return_type))
