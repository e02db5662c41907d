"""Tokenize HTML into tags and text in a single pass.

As in a browser, an unterminated tag or comment consumes the rest of the page. Input is therefore
never rescanned, whereas a page with many unterminated tags can stall ``html.parser``.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import Literal

_MARKUP = re.compile(
    r"""
      <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/$""")

# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in ("script", "style", "title", "textarea")
}

# Python's int() rejects thousands of digits. Eight are enough to identify an out-of-range code point.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercase name. For duplicate names, keep the first value."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def tokens(html: str) -> Iterator[tuple[Literal["start", "end", "text"], str, str]]:
    """Yield each token's kind, lowercase tag and content, skipping comments and raw text such as scripts and styles.

    A start tag's content is its unparsed attribute string. Character references in text are decoded.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "text", "", _decode_entities(html[pos : match.start()])
        pos = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        attributes = match["attributes"]
        if not match["slash"]:
            yield "start", tag, attributes
        if match["slash"] or _SELF_CLOSING.search(attributes[-2:]):
            yield "end", tag, ""
        elif tag in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    yield "text", "", _decode_entities(html[pos:])
