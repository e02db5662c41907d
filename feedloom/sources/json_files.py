"""Read the UTF-8 bytes of a JSON file block by block.

A single emoji makes a Python string use four bytes per character, so a file is never decoded all at once.
Error positions are still reported relative to the whole file.
"""

import codecs
import json
import re
from collections import deque
from collections.abc import Iterator
from itertools import islice

from feedloom.sources.json_text import (
    build_validation_decoder,
    read_value,
    read_document,
    build_strict_decoder,
)

_BLOCK_BYTES = 64 * 1024

# Outside a string, the decoder looks ahead fewer than this many characters from where it stops.
_LOOK_AHEAD = 16

_ARRAY_START = re.compile(rb"[ \t\r\n]*\[")
_NEXT_NON_WHITESPACE = re.compile(r"[ \t\r\n]*(.?)")


def _iter_decoded_blocks(content: memoryview) -> Iterator[str]:
    start = 0
    while start < len(content):
        end = start + _BLOCK_BYTES
        try:
            block, bytes_consumed = codecs.utf_8_decode(
                content[start:end], "strict", end >= len(content)
            )
        except UnicodeDecodeError as error:
            error.start, error.end = start + error.start, start + error.end
            error.object = bytes(content[: error.end])
            raise
        yield block
        start += bytes_consumed


def _build_decode_error(content: memoryview, position: int, message: str) -> ValueError:
    """Build an error for character offset ``position`` in a file, formatted like ``json.JSONDecodeError``."""
    line, column, remaining = 1, 1, position
    for block in _iter_decoded_blocks(content):
        prefix = block[:remaining]
        line += prefix.count("\n")
        column = (
            len(prefix) - prefix.rindex("\n")
            if "\n" in prefix
            else column + len(prefix)
        )
        remaining -= len(prefix)
    return ValueError(f"{message}: line {line} column {column} (char {position})")


class _TextBuffer:
    """A sliding buffer of decoded ``text``. ``passed`` is its character offset in the file, ``place`` its cursor."""

    def __init__(self, content: memoryview):
        self.content = content
        self.blocks = _iter_decoded_blocks(content)
        self.decoder = build_strict_decoder()
        self.text = next(self.blocks, "")
        self.passed = 0
        self.place = 0

    def _extend(self) -> bool:
        """Discard consumed text and decode more, in proportion to the unread length. Return False at EOF."""
        new_blocks = list(
            islice(self.blocks, 1 + (len(self.text) - self.place) // _BLOCK_BYTES)
        )
        if new_blocks:
            self.text, self.passed, self.place = (
                "".join([self.text[self.place :], *new_blocks]),
                self.position(),
                0,
            )
        return bool(new_blocks)

    def position(self) -> int:
        return self.passed + self.place

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at EOF."""
        while True:
            match = _NEXT_NON_WHITESPACE.match(self.text, self.place)
            self.place = match.start(1)
            if match[1] or not self._extend():
                return match[1]

    def take(self, char: str) -> bool:
        """Consume ``char`` if it comes next, and return whether it matched."""
        if matched := self.peek() == char:
            self.place += 1
        return matched

    def value(self) -> tuple[object, str]:
        """Return the next value and its raw text. If it may be truncated, extend the buffer and retry."""
        self.peek()
        while True:
            try:
                value, end = read_value(self.decoder, self.text, self.place)
            except json.JSONDecodeError as error:
                if error.doc is not self.text:
                    raise
                maybe_truncated = error.pos + _LOOK_AHEAD > len(
                    self.text
                ) or error.msg.startswith("Unterminated string")
                if maybe_truncated and self._extend():
                    continue
                raise _build_decode_error(
                    self.content, self.passed + error.pos, error.msg
                ) from None
            if end + _LOOK_AHEAD <= len(self.text) or not self._extend():
                start, self.place = self.place, end
                return value, self.text[start:end]


def starts_with_array(content: memoryview) -> bool:
    """Return whether the file's first non-whitespace character is ``[``."""
    return bool(_ARRAY_START.match(content))


def read_elements(content: memoryview) -> Iterator[tuple[object, str]]:
    """Yield each top-level array element with its raw text. ``content`` must satisfy ``starts_with_array``.

    Raises ``ValueError`` on reaching malformed JSON or trailing data after the array.
    """
    # Decode every block first so encoding errors anywhere in the file take precedence over syntax errors.
    deque(_iter_decoded_blocks(content), maxlen=0)
    buffer = _TextBuffer(content)
    buffer.take("[")
    has_next = buffer.peek() != "]"
    end = buffer.position()
    expected = "',' or the end of the array and of the text" if has_next else "value"
    while has_next:
        yield buffer.value()
        end = buffer.position()
        has_next = buffer.take(",")
    if not buffer.take("]") or buffer.peek():
        raise _build_decode_error(content, end, f"Expecting {expected}")


def check_well_formed(content: memoryview) -> None:
    """Raise ``ValueError`` unless the file contains exactly one valid JSON value."""
    # Replace non-ASCII characters with "?", which takes one byte and is valid in exactly the same positions.
    text = "".join(
        block.encode("ascii", "replace").decode()
        for block in _iter_decoded_blocks(content)
    )
    read_document(build_validation_decoder(), text)
