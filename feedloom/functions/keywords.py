"""Keyword lists and matching expressions.

Keywords are matched as substrings of the lowercased comment. Word boundaries and negation are
ignored, so both "chocolate" and "not late" match ``late``.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Fault keywords, in order of precedence. "average" also counts as a complaint.
FAULT_KEYWORDS = ("damaged", "late", "defective", "broken", "poor", "slow")
COMPLAINT_KEYWORDS = (*FAULT_KEYWORDS, "average")
COMPLAINT_LABELS = {"average": "average quality"}

# Keywords for classifying comments by topic and tone.
TOPIC_KEYWORDS = ("delivery", "quality", "service", "price")
POSITIVE_KEYWORDS = ("excellent", "great", "good")
NEGATIVE_KEYWORDS = ("late", "poor", "average")


def mentions(lowered: Column, *keywords: str) -> Column:
    """Return whether the lowercased comment contains any of the keywords, or null for a null comment."""
    return reduce(
        operator.or_, (lowered.contains(keyword.lower()) for keyword in keywords)
    )


def complaint_type(
    lowered: Column, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> Column:
    """Return the label of the first entry in ``keywords`` that matches the lowercased comment, or null."""
    return coalesce(
        *(
            when(mentions(lowered, keyword), COMPLAINT_LABELS.get(keyword, keyword))
            for keyword in keywords
        )
    )


def keyword_tone(lowered: Column) -> Column:
    """Classify a comment as ``positive``, ``negative``, ``mixed`` or ``none`` by keyword matches."""
    has_negative = mentions(lowered, *NEGATIVE_KEYWORDS)
    return (
        when(
            mentions(lowered, *POSITIVE_KEYWORDS),
            when(has_negative, "mixed").otherwise("positive"),
        )
        .when(has_negative, "negative")
        .otherwise("none")
    )
