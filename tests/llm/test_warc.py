"""The corrupt records and files in this module are synthetic test data."""

import gzip
import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.queries import warc_round_trip
from feedloom.llm.warc import read_warc, resolve_revisits, write_warc
from feedloom.llm.warc_format import encode_chunked, decode_chunked, split_records
from tests.llm.corpus import (
    create_corpus_folder,
    pages,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=1\r\nhello\r\nA\r\n, archives\r\n0\r\nT: 1\r\n\r\n"


def record(block, **fields):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_segmented_records(record_id, total=len(CHUNKED_HTTP_RESPONSE)):
    blocks = [
        CHUNKED_HTTP_RESPONSE[start : start + 7]
        for start in range(0, len(CHUNKED_HTTP_RESPONSE), 7)
    ]
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(blocks[0], Type="response", Record_ID=record_id, Segment_Number=1),
        *(
            record(block, **continuation_fields, Segment_Number=number)
            for number, block in enumerate(blocks[1:-1], 2)
        ),
        record(
            blocks[-1],
            **continuation_fields,
            Segment_Number=len(blocks),
            Segment_Total_Length=total,
        ),
    ]


def expected_round_trip(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_ref, None


@settings(deadline=None, database=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload
    assert decode_chunked(encode_chunked(payload, chunk_size)[:-5]) is None


def test_validates_and_reassembles_unordered_segments_across_files(spark, tmp_path):
    gap_segments = build_segmented_records("gap")
    conflict_segments = build_segmented_records("clash")
    records = [
        *build_segmented_records("good") * 2,
        *gap_segments[:3],
        *gap_segments[4:],
        *build_segmented_records("no end")[:-1],
        *build_segmented_records("no start")[1:],
        *build_segmented_records("short", total=5),
        *conflict_segments,
        conflict_segments[2].replace(CHUNKED_HTTP_RESPONSE[14:21], b"1234567"),
        record(CHUNKED_HTTP_RESPONSE, Type="response", Record_ID="whole"),
        record(CHUNKED_HTTP_RESPONSE[:60], Type="response", Record_ID="framing"),
        record(
            CHUNKED_HTTP_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[0::3]))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::3]))
    )
    (tmp_path / "cut.warc").write_bytes(
        b"".join(records[2::3]) + record(CHUNKED_HTTP_RESPONSE, Record_ID="lost")[:-20]
    )
    assert_same_rows(
        collect_rows(
            read_warc(spark, str(tmp_path)), "record_id", "payload", "problem"
        ),
        [
            *((record_id, b"hello, archives", None) for record_id in ("good", "whole")),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "no end", "no start")
            ),
            ("short", None, "wrong total length"),
            ("clash", None, "conflicting segments"),
            ("framing", None, "bad chunk framing"),
            ("digest", None, "wrong payload digest"),
            (None, None, "damaged file: a record is cut off"),
        ],
    )


def test_segmented_payloads_round_trip_across_files(spark, as_if_large, tmp_path):
    adversarial_text = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 60
    rows = [
        (1, "http://a/\r\nX: é", adversarial_text),
        (2, None, adversarial_text),
        (None, "u", adversarial_text),
        (3, "u", None),
        (-4, "u", "small"),
    ]
    archive = tmp_path / "archive"
    write_warc(
        with_conflicting_columns(pages(spark, rows)),
        str(archive),
        segment_bytes=61,
        chunk_bytes=13,
        file_bytes=300,
    )
    blocks = [
        block
        for file in archive.glob("*.gz")
        for *_, block in split_records(file.read_bytes())
    ]
    assert len(list(archive.glob("*.gz"))) > 5 and len(blocks) > 30
    records = resolve_revisits(read_warc(spark, str(archive)), "payload")
    assert_same_rows(
        records.selectExpr(
            "page_id", "url", "record_type", "coalesce(payload, original.payload)"
        ),
        [
            (1, "http://a/%0D%0AX:%20%C3%A9", "revisit", adversarial_text.encode()),
            (2, "about:blank", "response", adversarial_text.encode()),
            (None, "u", "revisit", adversarial_text.encode()),
            (3, "u", "response", b""),
            (-4, "u", "response", b"small"),
        ],
    )


def test_round_trip_query_returns_metadata_for_every_page(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        *["é" * 500, "x" * 999, "long " * 400_000] * 3,
        *["hot " * 300] * 200,
    ]
    rows = read_parquet_rows(sample_dir, "pages") + [
        (2**40 + n, None, text) for n, text in enumerate(texts)
    ]
    result = warc_round_trip(
        spark, create_corpus_folder(spark, tmp_path, pages=rows + rows[-205:])
    )
    assert_same_rows(result, expected_round_trip(rows))
