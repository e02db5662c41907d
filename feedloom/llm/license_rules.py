"""Signature rules for the license scanner.

Individual rules are defined in ``license_rules.txt``. The GNU and Creative Commons licenses come in
many versions and variants with the same wording, so their rules are generated here from templates.
"""

from collections.abc import Iterator
from enum import Enum
from importlib.resources import files
from typing import NamedTuple


class Evidence(Enum):
    """The type of evidence a rule matches. Each value is the confidence that a matching text is under the license."""

    TEXT = 1.0
    VERSION = 0.9
    NAME = 0.7
    FAMILY = 0.5
    HINT = 0.3


class Rule(NamedTuple):
    """``pattern`` matches lower-case words separated by single spaces; every match contains one of ``keywords``."""

    label: str
    evidence: Evidence
    keywords: tuple[str, ...]
    pattern: str


# (abbreviation, keyword from the name, name pattern, versions) for each GNU license.
_GNU_LICENSES = (
    ("agpl", "affero", "affero (?:general public licen[sc]e|gpl)", ("1.0", "3.0")),
    (
        "lgpl",
        "general",
        "(?:lesser|library) general public licen[sc]e",
        ("2.0", "2.1", "3.0"),
    ),
    ("gfdl", "documentation", "free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("gpl", "general", "general public licen[sc]e", ("1.0", "2.0", "3.0")),
)
_PUBLISHED_BY_PATTERN = "(?: (?:as )?published by the free software foundation)?"
_OR_LATER_PATTERN = f"(?: of the licen[sc]e)?{_PUBLISHED_BY_PATTERN} or (?:at your option )?(?:any )?(?:later|newer|higher)"

# Long-form patterns for the Creative Commons conditions, the combinations in use, and their versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_VARIANTS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    """Build a regex for a version number in normalized text, where a minor version of 0 is optional."""
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9](?![^ ])))" if minor == "0" else f"{major} {minor}"


def _gnu_rules() -> Iterator[Rule]:
    for abbrev, keyword, name, versions in _GNU_LICENSES:
        title = f"(?:gnu )?(?:{name}(?: {abbrev})?|{abbrev})"
        for version in versions:
            keywords = (
                keyword,
                abbrev,
                f"{abbrev}{version[0]}",
                f"{abbrev}v{version[0]}",
            )
            pattern = f"{title}{_PUBLISHED_BY_PATTERN}(?: either)?(?: version | ?v ?| ?){_version_pattern(version)}"
            yield Rule(
                f"{abbrev}-{version}-or-later",
                Evidence.VERSION,
                keywords,
                pattern + _OR_LATER_PATTERN,
            )
            yield Rule(f"{abbrev}-{version}", Evidence.VERSION, keywords, pattern)
            yield Rule(
                f"{abbrev}-{version}",
                Evidence.VERSION,
                keywords,
                f"version {_version_pattern(version)} of the {title}",
            )
        yield Rule(
            abbrev,
            Evidence.NAME,
            (keyword, abbrev),
            f"(?:gnu )?{name}|gnu {abbrev}|{abbrev} licen[sc]ed?",
        )


def _creative_commons_rules() -> Iterator[Rule]:
    keywords = ("cc", "commons", "creativecommons")
    for variant in _CC_VARIANTS:
        short_form = variant.replace("-", " ")
        long_form = " ".join(_CC_CONDITIONS[code] for code in variant.split("-"))
        title = f"(?:cc|creative commons|creativecommons org licenses) (?:{short_form}|{long_form})"
        for version in _CC_VERSIONS:
            pattern = f"{title}(?: licen[sc]e)?(?: version | v ?| ){_version_pattern(version)}"
            yield Rule(f"cc-{variant}-{version}", Evidence.VERSION, keywords, pattern)
        yield Rule(f"cc-{variant}", Evidence.NAME, keywords, title)


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format of ``license_rules.txt``."""
    rules, evidence = [], None
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            evidence = Evidence[line.strip("[]").upper()]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = pattern.replace("LICENSE", "licen[sc]e").replace(
                " V", " (?:version |v ?)?"
            )
            rules.append(Rule(label, evidence, tuple(keywords.split(",")), pattern))
    return rules


def default_rules() -> list[Rule]:
    """Return the built-in rules, in order."""
    rules_text = (
        files("feedloom.llm").joinpath("license_rules.txt").read_text(encoding="utf-8")
    )
    return [*parse_rules(rules_text), *_gnu_rules(), *_creative_commons_rules()]
