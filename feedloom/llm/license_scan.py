"""Detect the licenses that a text mentions or quotes, using an ordered table of signature rules.

Text is normalized to lower-case words separated by single spaces, so punctuation, comment markers
and line breaks are ignored. Each rule's keywords act as a prefilter: its regular expression runs only
on texts that contain one of them. Where detections overlap, the more specific one is kept.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedloom.llm.batches import apply_text_udf
from feedloom.llm.license_rules import Evidence, Rule, default_rules

# Lower-case ASCII letters, preserve digits and non-ASCII bytes, and treat everything else as a word separator.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_DETECTIONS_SCHEMA = """array<struct<
    label: string, evidence: string, first_word: bigint, n_words: bigint, confidence: double
>>"""


class _Match(NamedTuple):
    start: int
    end: int
    rank: int
    rule: Rule


def _resolve_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    """Drop matches contained in another match, then resolve partial overlaps in favour of the better rank.

    Among matches with identical spans, all but the best-ranked are treated as contained.
    """
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    covered = bytearray(max_end)
    selected = []
    for match in sorted(outermost, key=lambda match: match.rank):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return selected


def _to_word_spans(text: bytes, matches: Iterable[_Match]) -> Iterator[tuple]:
    word_index, byte_offset = 0, 0
    for start, end, _, rule in sorted(matches):
        word_index = word_index + text.count(b" ", byte_offset, start)
        byte_offset = start
        evidence = rule.evidence
        yield rule.label, evidence.name.lower(), word_index, text.count(
            b" ", start, end
        ) + 1, evidence.value


def _make_scanner(rules: Sequence[Rule]) -> Callable[[bytes], tuple[int, list[tuple]]]:
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(sorted(rules, key=lambda rule: -rule.evidence.value)):
        pattern = re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])".encode())
        for keyword in rule.keywords:
            rules_by_keyword[keyword.encode()].append((rank, rule, pattern))
    keywords = frozenset(rules_by_keyword)

    def scan(content: bytes) -> tuple[int, list[tuple]]:
        words = content.translate(_WORD_BYTES).split()
        candidates = {
            entry
            for keyword in keywords.intersection(words)
            for entry in rules_by_keyword[keyword]
        }
        text = b" ".join(words) if candidates else b""
        matches = [
            _Match(*match.span(), rank, rule)
            for rank, rule, pattern in candidates
            for match in pattern.finditer(text)
        ]
        family_matches = [
            match for match in matches if match.rule.evidence is Evidence.FAMILY
        ]
        specific_matches = _resolve_overlaps(
            match for match in matches if match.rule.evidence is not Evidence.FAMILY
        )
        return len(words), list(_to_word_spans(text, family_matches + specific_matches))

    return scan


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add a ``licenses`` struct with the word count (``n_words``) of ``text`` and its ``detections``, in text order.

    Each detection has a ``label``, an ``evidence`` type with its ``confidence``, and a span given by
    ``first_word`` (zero-based) and ``n_words``. Rules are ranked by evidence confidence, then by their
    order. Every mention of a license family is reported, even if it overlaps another detection.

    Each row is scanned independently, including duplicates; a null or empty text has no words and no
    detections. Other columns pass through, but an existing ``licenses`` column is overwritten.
    """
    active_rules = default_rules() if rules is None else list(rules)
    result_type = f"struct<n_words: bigint, detections: {_DETECTIONS_SCHEMA}>"
    return docs.withColumn(
        "licenses",
        apply_text_udf("text", lambda: _make_scanner(active_rules), result_type),
    )
