"""Write pages to WARC 1.1 archives, and read archives back into complete payloads.

A large record may be split into segments, which can appear in any file in any order. The reader groups
them by origin id, sorts them by segment number, validates their total length, and then strips the
HTTP framing. Only segments are shuffled: unsegmented records are decoded in the task that reads them.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    count,
    element_at,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.execution import map_batches
from feedloom.llm import warc_format
from feedloom.llm.batches import CHUNK_BYTES, split_batches, encode_utf8
from feedloom.llm.corpus import checkpoint_to_parquet
from feedloom.operators.joins import lookup

_RECORD_SCHEMA = """
    record_id string, record_type string, url string, page_id bigint, refers_to string,
    payload binary, problem string
"""
_SEGMENT_SCHEMA = (
    "origin_id string, number int, total_length bigint, header binary, payload binary"
)


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by total ``payload`` size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 256
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _flat_map(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Call ``func`` with each row's column values and flatten the resulting dicts into a DataFrame."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        return _batch_rows(
            (output_row for values in inputs for output_row in func(*values)),
            arrow_schema,
        )

    return map_batches(df, map_partition, schema)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 1000,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4 * 1024,
    file_bytes: int = 256 * 1024 * 1024,
) -> None:
    """Write each row's ``html`` (as UTF-8), ``url`` and ``page_id`` to WARC files in the new directory ``path``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the copy with the largest ``page_id``
    is written as a response and the others as revisits. A response holds an HTTP message in chunks of
    ``chunk_bytes`` and is segmented if that message exceeds ``segment_bytes``, which bounds record size
    regardless of page length. Each gzip file holds up to about ``file_bytes`` of records.

    Null html is treated as empty, a null url becomes ``about:blank``, and a null ``page_id`` sorts lowest.
    Rows that match on all three columns are written as identical records. Other columns are ignored.
    Spark commits the files, so a failed task leaves no partial output.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.select("page_id", "url", encode_utf8("html").alias("payload"))
        .withColumn("digest", unhex(sha1("payload")))
        .withColumn("record_id", _record_id())
    )
    candidates = checkpoint_to_parquet(
        captures.where(length("payload") >= revisit_from_bytes).drop("payload")
    )
    originals = checkpoint_to_parquet(
        candidates.groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("digest", "original")
    )
    is_revisit = col("original.record_id") != col("record_id")
    deduplicated = lookup(
        captures, originals, "digest", "left", row_id="record_id", keys_like=candidates
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            records = [
                record
                for capture in batch.to_pylist()
                for record in warc_format.encode_capture_records(
                    capture, warc_date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    # The text writer copies the bytes unchanged, and lineSep adds the record terminator that WARC requires.
    records = map_batches(deduplicated, encode_records, "record binary").select(
        col("record").cast("string")
    )
    writer = records.write.option(
        "maxRecordsPerFile", max(1, file_bytes // segment_bytes)
    )
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip", lineSep="\r\n\r\n"
    )


def _parse_unsegmented_records(path: str, content: bytes) -> Iterator[dict]:
    try:
        for header, fields, block in warc_format.split_records(content):
            if "warc-segment-number" not in fields:
                yield warc_format.decode_record(header, block)
    except warc_format.CorruptWarcError as exc:
        yield {"url": path, "problem": f"damaged file: {exc}"}


def _parse_segments(content: bytes) -> Iterator[dict]:
    try:
        for header, fields, block in warc_format.split_records(content):
            if "warc-segment-number" in fields:
                yield {
                    "origin_id": fields.get("warc-segment-origin-id")
                    or fields.get("warc-record-id"),
                    "number": warc_format.parse_int(
                        fields["warc-segment-number"], bits=32
                    ),
                    "total_length": warc_format.parse_int(
                        fields.get("warc-segment-total-length")
                    ),
                    "header": header,
                    "payload": block,
                }
    except warc_format.CorruptWarcError:
        return


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin into a ``header``, ordered ``blocks``, and a ``problem`` if validation fails."""
    # Deduplicate segments that were delivered more than once before collecting them into a record.
    grouped = (
        segments.distinct()
        .groupBy("origin_id")
        .agg(
            sort_array(
                collect_list(struct("number", "total_length", "header", "payload"))
            ).alias("parts")
        )
    )
    parts = col("parts")
    expected_length = element_at(parts, -1)["total_length"]
    actual_length = aggregate(
        parts, lit(0).cast("bigint"), lambda acc, part: acc + length(part["payload"])
    )
    problem = (
        when(size(array_distinct("parts.number")) < size(parts), "conflicting segments")
        .when(
            expected_length.isNull()
            | (parts["number"] != sequence(lit(1), size(parts))),
            "missing segment",
        )
        .when(actual_length != expected_length, "wrong total length")
    )
    return grouped.select(
        "origin_id", parts[0]["header"], parts["payload"], problem
    ).toDF("origin_id", "header", "blocks", "problem")


def _decode_segmented(
    origin_id: str, header: bytes, blocks: list[bytes], problem: str | None
) -> list[dict]:
    return [
        {
            **warc_format.decode_record(header, b"".join(blocks), problem),
            "record_id": origin_id,
        }
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` into one row per record, reassembling segments.

    The columns are ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (a record id),
    ``payload`` and ``problem``. Revisits have no payload; see ``resolve_revisits``. Neither do invalid
    records: those with a missing or conflicting segment, a total length mismatch, bad chunk framing or
    a payload digest mismatch. A corrupt file yields the records before the corruption, plus one error
    row with the file path as its ``url``. Each task holds one file's raw bytes in memory.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    unsegmented = _flat_map(
        files.select("path", "content"), _parse_unsegmented_records, _RECORD_SCHEMA
    )
    segments = _flat_map(files.select("content"), _parse_segments, _SEGMENT_SCHEMA)
    return unsegmented.unionByName(
        _flat_map(_reassemble_segments(segments), _decode_segmented, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that a revisit refers to, or null otherwise.

    ``records`` is scanned twice, so it should be materialized first. Its responses must be distinct.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    records = records.drop("original")
    revisits = lookup(
        records.where(is_revisit), responses, "refers_to", "left", row_id="record_id"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
