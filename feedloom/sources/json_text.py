"""Strict JSON parsing that preserves numbers as written and has no nesting depth limit."""

import json
import re

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]+|\\.)*+"?|[][{}]', re.DOTALL)
_NUMBER_PARTS = re.compile(r"(-?)(\d+)\.?(\d*)(?:[eE](.+))?")
_WHITESPACE = " \t\r\n"

# Maximum number of digits in a signed 64-bit integer.
_MAX_DIGITS = 19


class RawJson(str):
    """JSON text that is serialized verbatim. In a decoded value, it represents a number."""

    __slots__ = ()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def build_strict_decoder() -> json.JSONDecoder:
    """Build a decoder that preserves numbers as ``RawJson`` and rejects NaN and Infinity."""
    return json.JSONDecoder(
        parse_int=RawJson, parse_float=RawJson, parse_constant=_reject_constant
    )


def build_validation_decoder() -> json.JSONDecoder:
    """Build a decoder that accepts the same input as the strict decoder but discards parsed object members."""
    return json.JSONDecoder(
        object_pairs_hook=lambda _: (),
        parse_int=RawJson,
        parse_constant=_reject_constant,
    )


def _read_nested(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[object, int]:
    """Decode an array or object iteratively, innermost first, using placeholder ``[n]`` for its n-th nested value."""
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in _STRING_OR_BRACKET.finditer(text, start):
        if token[0] in ("[", "{"):
            stack[-1][0].append(text[start : token.start()])
            stack.append(([], []))
            start = token.start()
        elif token[0] in ("]", "}"):
            fragments, children = stack.pop()
            value = decoder.decode("".join(fragments) + text[start : token.end()])
            for key, item in list(
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                if isinstance(item, list):
                    value[key] = children[int(item[0])]
            start = token.end()
            if len(stack) == 1:
                return value, start
            fragments, children = stack[-1]
            fragments.append(f"[{len(children)}]")
            children.append(value)
    raise json.JSONDecodeError("Unclosed bracket", text, len(text))


def read_value(decoder: json.JSONDecoder, text: str, start: int) -> tuple[object, int]:
    """Return the decoded value at ``start`` and its end offset. Raises ``ValueError`` if it is missing or invalid."""
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        return _read_nested(decoder, text, start)


def read_document(decoder: json.JSONDecoder, text: str) -> object:
    """Decode ``text`` as a single JSON value. Raises ``ValueError`` on invalid JSON or trailing data."""
    value, end = read_value(decoder, text, len(text) - len(text.lstrip(_WHITESPACE)))
    if text[end:].strip(_WHITESPACE):
        raise json.JSONDecodeError("Extra data", text, end)
    return value


def compact(value: object) -> str:
    """Serialize a decoded value as JSON with no whitespace between tokens."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            members = [
                part
                for key, item in value.items()
                for part in (RawJson(","), key, RawJson(":"), item)
            ]
            stack += reversed([RawJson("{"), *members[1:], RawJson("}")])
        elif isinstance(value, list):
            items = [part for item in value for part in (RawJson(","), item)]
            stack += reversed([RawJson("["), *items[1:], RawJson("]")])
        else:
            parts.append(
                value
                if isinstance(value, RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(parts)


def truncate_to_integer(number: str) -> str | None:
    """Truncate a numeric string toward zero without rounding error. May return None if it far exceeds 64 bits."""
    if number.isdigit():
        return number
    sign, integer_part, fraction, exponent = _NUMBER_PARTS.fullmatch(number).groups()
    digits = (integer_part + fraction).lstrip("0")
    integer_length = len(digits) - len(fraction) + float(exponent or 0)
    if not digits or integer_length <= 0:
        return "0"
    return (
        sign + digits.ljust(_MAX_DIGITS, "0")[: int(integer_length)]
        if integer_length <= _MAX_DIGITS
        else None
    )


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()
