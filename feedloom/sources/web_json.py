"""Parse the web feed: files that each contain one JSON array of feedback objects."""

import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from feedloom.functions.conversions import to_integer
from feedloom.functions.text import strip
from feedloom.sources.documents import PARSE_ERROR, SkipFileError, parse_documents
from feedloom.sources.files import Files, as_file_table, drop_placeholder_rows
from feedloom.sources.json_files import (
    check_well_formed,
    starts_with_array,
    read_elements,
)
from feedloom.sources.json_text import (
    RawJson,
    compact,
    read_document,
    replace_lone_surrogates,
    build_strict_decoder,
    truncate_to_integer,
)

WEB_KEYS = ("customer_id", "rating", "comments")

_FIELDS = (
    "payload",
    *(f"{key}_{part}" for key in WEB_KEYS for part in ("type", "text", "whole")),
)


def _describe_value(value: object) -> tuple[str, str, str | None]:
    """Return a value's JSON type, its text for rejection messages, and its integer part if a number or boolean."""
    if isinstance(value, RawJson):
        return "number", value, truncate_to_integer(value)
    if isinstance(value, bool):
        return "boolean", str(value), str(int(value))
    if value is None:
        return "null", str(value), None
    return (
        ("string", replace_lone_surrogates(value), None)
        if isinstance(value, str)
        else ("nested", replace_lone_surrogates(compact(value)), None)
    )


def _build_record(element: object, payload: str) -> tuple:
    members = element if isinstance(element, dict) else {}
    record = (payload,)
    for key in WEB_KEYS:
        record += (
            _describe_value(members[key]) if key in members else ("absent", None, None)
        )
    return record


def _parse_json_array(content: memoryview) -> Iterator[tuple]:
    try:
        if not starts_with_array(content):
            check_well_formed(content)
            raise SkipFileError("root is not an array")
        for element in read_elements(content):
            yield _build_record(*element)
    except ValueError as error:
        raise SkipFileError(PARSE_ERROR, str(error)) from error


def _parse_json_lines(content: memoryview) -> Iterator[tuple]:
    """Yield one record per complete line. A malformed line has no keys, so only that record is rejected."""
    decoder = build_strict_decoder()
    for line in io.BytesIO(content):
        if not line.endswith(b"\n"):
            break
        try:
            element = read_document(decoder, line.decode())
        except ValueError:
            element = None
        yield _build_record(element, line.strip().decode(errors="replace"))


def _cast_to_integer(key: str) -> Column:
    """Cast a number (truncated toward zero), boolean (1 or 0) or integer string. Anything else becomes null."""
    from_string = when(
        col(f"{key}_type") == "string", to_integer(col(f"{key}_stripped"))
    )
    return from_string.otherwise(col(f"{key}_whole").try_cast("bigint"))


def parse_web_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per array element. A file with no elements yields a placeholder row.

    Each converted value also has ``_type``, ``_text`` (original) and ``_stripped`` (trimmed) columns.
    ``payload`` holds the full element. If ``files`` has an ``is_json_lines`` column, each line is an element.
    """
    records_df = parse_documents(
        files,
        _parse_json_lines if "is_json_lines" in files.columns else _parse_json_array,
        _FIELDS,
    )
    return records_df.withColumns(
        {f"{key}_stripped": strip(f"{key}_text") for key in WEB_KEYS}
    ).withColumns(
        {
            "customer_id": _cast_to_integer("customer_id"),
            "rating": _cast_to_integer("rating"),
            "comments": when(col("comments_type") == "string", col("comments_text")),
        }
    )


def read_web_json(spark: SparkSession, files: Files) -> DataFrame:
    """Read numbered, typed records and list their missing keys. A key with a null value counts as present."""
    missing_keys = concat_ws(
        ",", *(when(col(f"{key}_type") == "absent", key) for key in WEB_KEYS)
    )
    records_df = drop_placeholder_rows(parse_web_files(as_file_table(spark, files)))
    return records_df.select(
        "file_id", "record_number", *WEB_KEYS, missing_keys.alias("missing_keys")
    )
