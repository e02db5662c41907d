"""Parse whole JSON and XML documents into records of strings, in Arrow batches.

A file must be skipped entirely if any part is malformed, and a rejected record must report its
original value. Spark's JSON and XML readers support neither: they ignore trailing text, return
partial results for truncated files and reformat numbers. Python's strict parsers therefore extract
the records; casting and validation are left to Column expressions.

Python objects take far more memory than the source text, so only about ``_BUFFER_BYTES`` of record
text is buffered at once. A larger file is parsed twice: first to validate it, then to stream its records.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedloom.execution import map_batches
from feedloom.functions.text import null_to_empty
from feedloom.sources.files import records_before, repartition_files

PARSE_ERROR = "parse error"


_BUFFER_BYTES = 256 * 1024

# Estimated overhead per record or file, in addition to its text.
_OVERHEAD_BYTES = 64

# Yields records from a file's bytes. Raising ``SkipFileError`` at any point discards all of the file's records.
RecordParser = Callable[[memoryview], Iterator[tuple]]


class SkipFileError(Exception):
    """Raised to skip a file, with a reason and an optional parser error message."""

    def __init__(self, reason: str, detail: str | None = None):
        super().__init__(reason, detail)


class _FileChunk(NamedTuple):
    """Consecutive records from one file, or its skip reason. ``row`` is the file's index in the batch."""

    row: int
    size: int
    records: list[tuple]
    first_index: int = 0
    skip_reason: str | None = None
    skip_detail: str | None = None


def _batch_by_size(items: Iterable, size: Callable[..., int]) -> Iterator[list]:
    """Yield the items in batches of about ``_BUFFER_BYTES``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size(item) + _OVERHEAD_BYTES
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_file_chunks(contents: pa.Array, parser: RecordParser) -> Iterator[_FileChunk]:
    """Parse each file in order, yielding at least one chunk per file."""
    for row_index, value in enumerate(contents):
        content = memoryview(value.as_buffer()).cast("B")
        exceeds_buffer = len(content) > _BUFFER_BYTES
        try:
            records = list(deque(parser(content), maxlen=1 if exceeds_buffer else None))
        except SkipFileError as error:
            yield _FileChunk(row_index, 0, [], 0, *error.args)
            continue
        if not (exceeds_buffer and records):
            yield _FileChunk(row_index, len(content), records)
            continue
        first_index = 0
        for records in _batch_by_size(
            parser(content), lambda record: sum(map(len, filter(None, record)))
        ):
            yield _FileChunk(row_index, _BUFFER_BYTES, records, first_index)
            first_index += len(records)


def parse_documents(
    files: DataFrame, parser: RecordParser, fields: Sequence[str]
) -> DataFrame:
    """Return one row per parsed record, numbered from 1, or a placeholder row for a file with no records.

    The output keeps every column of ``files`` except ``file_text``, and adds ``fields``, ``skip_reason``
    and ``skip_detail``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))
        for batch in batches:
            for chunks in _batch_by_size(
                _iter_file_chunks(batch["file_text"], parser), lambda chunk: chunk.size
            ):
                row_indexes, _, records, first_indexes, reasons, details = zip(*chunks)
                yield (
                    batch.drop_columns("file_text")
                    .take(pa.array(row_indexes))
                    .append_column("skip_reason", pa.array(reasons, pa.string()))
                    .append_column("skip_detail", pa.array(details, pa.string()))
                    .append_column("first_index", pa.array(first_indexes, pa.int64()))
                    .append_column("records", pa.array(records, records_type))
                )

    file_metadata = files.drop("file_text")
    record_schema = StructType([StructField(name, StringType()) for name in fields])
    skip_fields = [
        StructField(name, StringType()) for name in ("skip_reason", "skip_detail")
    ]
    chunk_fields = [
        StructField("first_index", LongType()),
        StructField("records", ArrayType(record_schema)),
    ]
    schema = StructType([*file_metadata.schema, *skip_fields, *chunk_fields])
    file_columns = schema.names[: -len(chunk_fields)]
    binary_files = repartition_files(files).withColumn(
        "file_text", null_to_empty("file_text").cast("binary")
    )
    return (
        map_batches(binary_files, parse_batches, schema)
        .select(
            *file_columns,
            "first_index",
            posexplode_outer("records").alias("index", "record")
        )
        .withColumn(
            "record_number",
            records_before(files) + col("first_index") + col("index") + 1,
        )
        .select(*file_columns, "record_number", "record.*")
    )
