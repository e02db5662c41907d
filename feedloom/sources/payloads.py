"""Parse staged payloads as strict JSON."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.execution import map_batches, evaluate_once
from feedloom.sources.json_text import (
    compact,
    read_document,
    replace_lone_surrogates,
    build_strict_decoder,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'(?s)"((?:[^"\\]+|\\.)*+)"'
_STRING_MARKER = "'"

# Maps a value's first character, after strings are marked, to its JSON type. Anything else is a number.
_TYPES_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _with_parsed_json(df: DataFrame, text: Column, object_type: str) -> DataFrame:
    """Add ``parsed``: ``text`` parsed as ``object_type``, or null unless it is exactly one JSON object.

    ``from_json`` ignores data after the first value, so the payload is wrapped in a two-element
    array, where trailing data causes a parse error. The second element is a sentinel containing
    the payload's hash, so trailing data cannot be mistaken for it.
    """
    checksum = xxhash64("payload").cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"seal":'), checksum, lit("}]"))
    return (
        df.withColumn(
            "pair",
            evaluate_once(
                from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("parsed", when(get("pair", 1)["seal"] == checksum, get("pair", 0)))
        .drop("pair")
    )


def with_payload_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract top-level ``keys`` from ``payload`` as string columns, using the last value of a duplicate key.

    Strings are unquoted, missing keys and JSON nulls become null, and other values become compact
    JSON. Parsing runs in Python because Spark's parser would reformat numbers and lose precision.
    """

    def to_string(value: object) -> str | None:
        return (
            None
            if value is None
            else replace_lone_surrogates(
                value if isinstance(value, str) else compact(value)
            )
        )

    def extract_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = build_strict_decoder()

        def parse_payload(payload: bytes | None) -> dict:
            try:
                root = read_document(decoder, (payload or b"").decode())
            except ValueError:
                return {}
            return root if isinstance(root, dict) else {}

        for batch in batches:
            objects = list(
                map(parse_payload, batch["payload"].cast(pa.binary()).to_pylist())
            )
            for key in keys:
                batch = batch.append_column(
                    key,
                    pa.array([to_string(obj.get(key)) for obj in objects], pa.string()),
                )
            yield batch

    return map_batches(
        df,
        extract_values,
        StructType([*df.schema, *(StructField(key, StringType()) for key in keys)]),
    )


def explode_payload_keys(df: DataFrame) -> DataFrame:
    """Return one row per distinct top-level key of ``payload``, with ``json_key`` and its value's ``json_type``."""
    # "4" and 4 are indistinguishable once parsed as strings, so prefix every JSON string with a marker first.
    marked_payload = regexp_replace("payload", _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    keys = col("keys")
    entries = (
        _with_parsed_json(df, marked_payload, "map<string,string>")
        .withColumn("keys", map_keys("parsed"))
        .withColumn("has_repeats", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode("parsed").alias("place", "key", "value"))
    )
    has_later_duplicate = array_contains(
        F.slice(keys, col("place") + 2, size(keys)), col("key")
    )
    value = col("value")
    json_type = coalesce(
        *(
            when(value.startswith(prefix), type_name)
            for prefix, type_name in _TYPES_BY_FIRST_CHAR.items()
        ),
        when(value.isNull(), "null").otherwise("number"),
    )
    return entries.filter(~col("has_repeats") | ~has_later_duplicate).select(
        *df.columns,
        substr("key", lit(2)).alias("json_key"),
        json_type.alias("json_type"),
    )
