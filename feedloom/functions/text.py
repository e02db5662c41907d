"""Text expressions: whitespace trimming, case and accent folding, and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

# Unicode whitespace, matching Python's str.strip. The highest such code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The combining diacritical marks, the vowel points of Hebrew and Arabic, and the voicing marks of
# kana. Vowel signs of Indic and Thai scripts are not accents.
_ACCENT_RANGES = (
    (0x0300, 0x0370),
    (0x05B0, 0x05BE),
    (0x05C1, 0x05C3),
    (0x064B, 0x0653),
    (0x3099, 0x309B),
)
_ACCENTS = "".join(
    chr(code) for start, end in _ACCENT_RANGES for code in range(start, end)
)

# Letters that Unicode does not decompose, but that its collation treats as variants of other letters.
_LETTER_VARIANTS = {
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ł": "l",
    "ŀ": "l",
    "ґ": "г",
    "ς": "σ",
}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "ĳ": "ij"}

# Hangul syllable code points are ordered by leading consonant, then vowel, then trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = "가", "힣"
_LEADS, _VOWELS, _ENDINGS = (
    "".join(map(chr, codes))
    for codes in (range(0x1100, 0x1113), range(0x1161, 0x1176), range(0x11A8, 0x11C3))
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would remove spaces only."""
    text = col(text) if isinstance(text, str) else text
    # Trimming a set of characters is slow, so skip text that starts and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & text.cast("binary").substr(-1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return null_to_empty(strip(text)) == ""


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map accented lowercase Latin, Greek and Cyrillic letters and voiced kana to their base letters."""
    characters = map(
        chr, (*range(0x80, 0x500), *range(0x1E00, 0x2000), *range(0x3041, 0x3100))
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in characters
        if letter == letter.lower()
    }
    return {
        letter: _LETTER_VARIANTS.get(base, base)
        for letter, base in base_letters.items()
        if base != letter
    } | _LETTER_VARIANTS


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into its two or three jamo. Other characters are unchanged."""
    syllable_index = F.ascii(character) - ord(_FIRST_SYLLABLE)
    num_endings = len(_ENDINGS) + 1
    jamo = concat(
        substring(
            lit(_LEADS),
            (syllable_index / num_endings / len(_VOWELS)).cast("int") + 1,
            1,
        ),
        substring(
            lit(_VOWELS),
            (syllable_index / num_endings).cast("int") % len(_VOWELS) + 1,
            1,
        ),
        trim(substring(lit(f" {_ENDINGS}"), syllable_index % num_endings + 1, 1)),
    )
    return when(character.between(_FIRST_SYLLABLE, _LAST_SYLLABLE), jamo).otherwise(
        character
    )


def fold(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Letters compare as under the ``UNICODE_CI_AI`` collation, whether composed or decomposed, but
    whitespace and invisible characters are significant. The key is a plain string, which can be
    hashed and sorts faster than a collated one. ASCII text is only lowercased.
    """
    return _folded_column(text) if isinstance(text, str) else _folded(text)


@cache
def _folded_column(name: str) -> Column:
    """Cache the fold expression per column, as it takes about 200 JVM calls to build and jobs reuse it."""
    return _folded(col(name))


def _folded(text: Column) -> Column:
    base_letters = _build_base_letter_map()
    has_hangul = text.rlike(f"[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}]")
    decomposed = coalesce(
        when(has_hangul, array_join(transform(split(text, ""), _decompose_hangul), "")),
        text,
    )
    key = translate(
        lower(upper(decomposed)),
        "".join(base_letters) + _ACCENTS,
        "".join(base_letters.values()),
    )
    for ligature, replacement in _LIGATURES.items():
        key = replace(key, lit(ligature), lit(replacement))
    return when(octet_length(text) == length(text), lower(text)).otherwise(key)


def fingerprint(*values: Column) -> list[Column]:
    """Return two 64-bit hashes to use as a fixed-size shuffle key in place of the values.

    Null hashes as a distinct value. Even among a trillion texts, the probability of any collision
    on both hashes is about one in 10^15.
    """
    hash_inputs = [part for value in values for part in (value.isNull(), value)]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def words(text: Column | str, min_letters: int = 1) -> Column:
    """Tokenize text into lowercase runs of at least ``min_letters`` Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_letters},}}"), 0)
