"""Tests for the CSV, JSON and XML readers. All malformed inputs are synthetic."""

import csv
import io
import json
import random
import tracemalloc

import pytest

from feedloom.operators.validation import validate_feed, rejected_records, skipped_files
from feedloom.sources import documents, json_files
from feedloom.sources.external_xml import read_external_xml
from feedloom.sources.files import read_folder
from feedloom.sources.large_files import split_csv_files, split_json_lines
from feedloom.sources.payloads import with_payload_values
from feedloom.sources.survey_csv import bulk_load_csv, read_survey_csv
from feedloom.sources.web_json import read_web_json
from tests import sequential
from tests.support import (
    SURVEY_HEADER,
    assert_same_rows,
    files,
    create_df,
    read_rows,
    collect_rows,
    settings,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def get_skip_reasons(source, files_df):
    return dict(
        collect_rows(
            skipped_files(validate_feed(source, files_df)), "file_id", "reasons"
        )
    )


def test_random_csv_parsing_matches_stdlib(spark):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "é"]
    texts = [
        f"{SURVEY_HEADER}\n" + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(1500)
    ]
    expected = [
        (file_id, record_number, *record.values())
        for file_id, text in enumerate(texts, 1)
        for record_number, record in enumerate(sequential.survey_entries(text), 2)
    ]
    assert_same_rows(read_survey_csv(spark, files(spark, *texts)), expected)


def test_large_quoted_field_is_not_truncated(spark):
    comment = 'a "b", c\n' * 200_000
    escaped = comment.replace('"', '""')
    text = f'{SURVEY_HEADER}\n1,n,e,r,5,"{escaped}",2024-01-01'
    assert collect_rows(read_survey_csv(spark, files(spark, text)), "comments") == [
        (comment,)
    ]


def test_bulk_load_maps_columns_by_position_and_keeps_short_records(spark):
    loaded_df = bulk_load_csv(spark, files(spark, "any header\n 7 , Ann ,,r,300\n"))
    assert collect_rows(loaded_df) == [(1, 2, 7, " Ann ", "", "r", None, None, None)]


def test_json_file_must_be_a_single_strictly_valid_array(spark):
    invalid = [
        "",
        "[",
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1]]",
        "[1] x",
        "[NaN]",
        "['a']",
        "[01]",
        '["\t"]',
        "[" * 100_000,
    ]
    invalid += ["\N{ZERO WIDTH NO-BREAK SPACE}[]", "[1,\N{NO-BREAK SPACE}2]", "{}\n{}"]
    expected = dict.fromkeys(range(1, len(invalid) + 1), "parse error") | {
        len(invalid) + 1: "root is not an array"
    }
    assert (
        get_skip_reasons("web", files(spark, *invalid, " {} ", " [ ] \n", "[[]]"))
        == expected
    )


def test_json_values_convert_as_documented(spark):
    cases = {
        "4.7": 4,
        "-0.9": 0,
        "35e-1": 3,
        "true": 1,
        '" +4 "': 4,
        "9007199254740993.5": 9007199254740993,
    }
    cases |= {
        "9007199254740993e0": 9007199254740993,
        "5.99999999999999999e0": 5,
        "0.04E+2": 4,
        "-12e1": -120,
    }
    cases |= {
        "0e999": 0,
        f"7e-{'9' * 30}": 0,
        f"7e{'9' * 400}": None,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(
        ['"4.7"', "null", "[4]", "1e400", str(2**63), "9.223372036854775808e18"]
    )
    text = (
        "[" + ",".join(f'{{"rating": 0, "rating": {value}}}' for value in cases) + "]"
    )
    ratings = collect_rows(
        read_web_json(spark, files(spark, text)).orderBy("record_number"), "rating"
    )
    assert [rating for (rating,) in ratings] == list(cases.values())


def test_web_rejects_report_raw_values(spark):
    element = (
        '{"customer_id": {"a": [1.50, "é"]}, "rating": 7.10, "comments": "\\ud83d"}'
    )
    rejects_df = rejected_records(validate_feed("web", files(spark, f"[ {element} ]")))
    reasons = (
        """rating out of range '7.10'; non-integer customer_id '{"a":[1.50,"é"]}'"""
    )
    assert collect_rows(rejects_df, "reasons", "context") == [(reasons, element)]


@pytest.mark.parametrize("depth", [1200, 50_000])
def test_deeply_nested_value_does_not_affect_other_records(spark, depth):
    nested = '[{"a]": ' * depth + "1.50" + "}]" * depth
    record = '{"customer_id": 1, "rating": 5, "comments": "Fine", "more": %s}'
    valid = (
        f'[{{"customer_id": 1, "rating": 5, "comments": {nested}}}, {record % nested}]'
    )
    invalid = f"[{record % nested}]"
    validated_df = validate_feed(
        "web", files(spark, valid, invalid.replace("1.50", "1,"))
    )
    assert_same_rows(
        collect_rows(validated_df.filter("reasons = ''"), "record_number", "comments"),
        [(2, "Fine")],
    )
    assert_same_rows(
        collect_rows(rejected_records(validated_df), "reasons"),
        [("missing/empty key 'comments'",), ("parse error",)],
    )


def test_staged_values_preserve_number_formatting(spark):
    values = [
        "12345678.9",
        "12345678901234567890.5",
        "1e400",
        '[1.10,{"a":-0,"é":null}]',
        "true",
    ]
    payloads_df = create_df(
        spark,
        "raw_web_feedback",
        [
            (n, f'{{"comments": {value.replace(",", " , ")}}}')
            for n, value in enumerate(values)
        ],
    )
    assert_same_rows(
        collect_rows(with_payload_values(payloads_df, ["comments"]), "id", "comments"),
        enumerate(values),
    )


@pytest.mark.parametrize(
    ("source", "text"), [("web", "[1,\n oops]"), ("external", "<r>\n&</r>")]
)
def test_reject_log_reports_parse_error_location(spark, source, text):
    ((reason, detail),) = collect_rows(
        rejected_records(validate_feed(source, files(spark, text))), "reasons", "detail"
    )
    assert reason == "parse error" and "line 2" in detail


def test_xml_reads_first_matching_children_of_top_level_reviews(spark):
    text = """<any><old><review><rating>1</rating></review></old><Review/>
        <review><rating> 4 </rating><rating>2</rating><comments>a&#233;<![CDATA[<&]]><b>x</b>y</comments></review>
    </any>"""
    assert collect_rows(read_external_xml(spark, files(spark, text))) == [
        (1, 1, "", "4", "aé<&")
    ]


def test_malformed_or_malicious_xml_files_are_skipped(spark):
    nested_entities = "".join(
        f'<!ENTITY e{n} "{f"&e{n - 1};" * 10}">' for n in range(1, 10)
    )
    invalid = [
        "",
        "<r><review><rating>5</rating></review>",
        "<r/>tail",
        '<?xml version="1.0" encoding="no-such"?><r/>',
        '<!DOCTYPE r [<!ENTITY outside SYSTEM "file:///nowhere">]><r>&outside;</r>',
        f'<!DOCTYPE r [<!ENTITY e0 "padding">{nested_entities}]><r>&e9;</r>',
    ]
    assert get_skip_reasons(
        "external", files(spark, *invalid, "<r/>")
    ) == dict.fromkeys(range(1, 7), "parse error")


@pytest.mark.parametrize(
    ("read", "table"),
    [
        (read_survey_csv, "survey_files"),
        (bulk_load_csv, "survey_files"),
        (read_web_json, "web_files"),
        (read_external_xml, "external_files"),
    ],
)
def test_folder_input_matches_file_table_input(
    spark, awkward_dir, tmp_path, read, table
):
    texts = [row[3] for row in read_rows(awkward_dir, table)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:03}.txt").write_bytes(text.encode())
    assert_same_rows(
        read(spark, str(tmp_path)), collect_rows(read(spark, files(spark, *texts)))
    )


def test_read_folder_keeps_empty_files_special_names_and_invalid_utf8(spark, tmp_path):
    contents = {
        "a b+c%20.json": b"[]",
        "empty.json": b"",
        "latin.json": '["é"]'.encode("latin-1"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_folder(spark, str(tmp_path))
    assert sorted(collect_rows(files_df, "file_id", "file_name")) == list(
        enumerate(contents, 1)
    )
    assert get_skip_reasons("web", files_df) == {2: "parse error", 3: "parse error"}


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert read_survey_csv(spark, str(tmp_path)).count() == 0


def test_chunked_csv_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(0)
    comments = ["plain", 'two\r\n\n"lines"', "a,b", "long\n" * 400]
    for name, header, line_ending in (
        ("a", SURVEY_HEADER, "\r\n"),
        ("b", SURVEY_HEADER, "\n"),
        ("c", "name", "\n"),
    ):
        buffer = io.StringIO()
        rows = [
            [n, "n", "e", "r", 5, *rng.choices(comments, [9, 9, 9, 1]), "d"]
            for n in range(60)
        ]
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [header.split(","), *rows[:9], [], *rows[9:]]
        )
        (tmp_path / name).write_bytes(buffer.getvalue().encode())
    (tmp_path / "d").write_text("")
    (tmp_path / "e").write_text(SURVEY_HEADER)
    with settings(spark, SMALL_PARTITIONS_CONF):
        chunks_df = split_csv_files(spark, str(tmp_path), records_per_piece=7)
    assert chunks_df.count() == 3 * 9 + 2
    assert_same_rows(
        read_survey_csv(spark, chunks_df),
        collect_rows(read_survey_csv(spark, str(tmp_path))),
    )
    assert sorted(
        collect_rows(skipped_files(validate_feed("survey", chunks_df)), "file_name")
    ) == [("c",), ("d",)]


def test_stray_csv_quotes_are_literal_regardless_of_chunk_boundaries(spark, tmp_path):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", ' 5" screen', "\\"]
    for name in "abcd":
        (tmp_path / name).write_bytes(
            f"{SURVEY_HEADER}\n{''.join(rng.choices(tokens, k=4000))}x\n".encode()
        )
    with settings(spark, SMALL_PARTITIONS_CONF):
        chunks_df = split_csv_files(spark, str(tmp_path), records_per_piece=7)
    assert_same_rows(
        read_survey_csv(spark, chunks_df),
        collect_rows(read_survey_csv(spark, str(tmp_path))),
    )


def test_json_lines_split_preserves_order_and_isolates_invalid_lines(spark, tmp_path):
    lines = [json.dumps({"customer_id": n, "comments": "a\nb"}) for n in range(1, 51)]
    lines[20:23] = ['{"customer_id": 21', '{"customer_id": 22}, {}', "23"]
    (tmp_path / "feed.jsonl").write_text("\r\n\n".join(lines))
    with settings(spark, SMALL_PARTITIONS_CONF):
        chunks_df = split_json_lines(spark, str(tmp_path), records_per_piece=7)
    expected = [(n, None if 21 <= n <= 23 else n) for n in range(1, 51)]
    assert_same_rows(
        read_web_json(spark, chunks_df).select("record_number", "customer_id"), expected
    )


def web_text(records):
    return json.dumps(
        [
            {"customer_id": n, "rating": 4, "comments": f"note {n}"}
            for n in range(1, records + 1)
        ]
    )


def external_text(records):
    template = "<review><customer_id>{0}</customer_id><rating>4</rating><comments>note {0}</comments></review>"
    return f"<reviews>{''.join(map(template.format, range(1, records + 1)))}</reviews>"


DOCUMENT_READERS = [(read_web_json, web_text), (read_external_xml, external_text)]


@pytest.mark.parametrize(("read", "text_of"), DOCUMENT_READERS)
@pytest.mark.parametrize("file_count", [1, 1000])
def test_document_splitting_uses_bounded_memory(
    spark, monkeypatch, read, text_of, file_count
):
    calls, map_batches = [], documents.map_batches
    monkeypatch.setattr(
        documents, "map_batches", lambda *args: calls.append(args) or map_batches(*args)
    )
    read(spark, files(spark, *[text_of(50_000 // file_count)] * file_count))
    ((input_df, split_batches, _),) = calls
    batches = input_df.toArrow().combine_chunks().to_batches()
    tracemalloc.start()
    try:
        record_count = sum(
            len(batch["records"].flatten()) for batch in split_batches(iter(batches))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 50_000
    assert peak_bytes < 10_000_000


@pytest.mark.parametrize(("read", "text_of"), DOCUMENT_READERS)
def test_large_file_has_consecutive_record_numbers_or_is_skipped(spark, read, text_of):
    text, padding = text_of(12_000), " " * 400_000
    df = files(
        spark,
        text_of(2),
        text,
        text[:-1],
        text + "x",
        padding + text_of(0),
        padding + text_of(3) + padding,
    )
    expected = [
        (file, n, f"note {n}")
        for file, count in ((1, 2), (2, 12_000), (6, 3))
        for n in range(1, count + 1)
    ]
    assert_same_rows(
        collect_rows(read(spark, df), "file_id", "record_number", "comments"), expected
    )


def profile_file_split(spark, monkeypatch, read, text):
    """Split a file into records and return the record count, skip reasons and peak Python memory in bytes."""
    calls, map_batches = [], documents.map_batches
    monkeypatch.setattr(
        documents, "map_batches", lambda *args: calls.append(args) or map_batches(*args)
    )
    read(spark, files(spark, text))
    ((input_df, split_batches, _),) = calls
    batches = input_df.toArrow().to_batches()
    record_count = 0
    skip_reasons = []
    tracemalloc.start()
    try:
        for batch in split_batches(iter(batches)):
            record_count += len(batch["records"].flatten())
            skip_reasons += filter(None, batch["skip_reason"].to_pylist())
        return record_count, skip_reasons, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("outline", "records", "reasons", "most_per_byte"),
    [
        ("[%s]", 30_000, [], 0.5),
        ("[%s", 0, ["parse error"], 0.5),
        ("[{oops}, %s]", 0, ["parse error"], 0.5),
        ('{"feedback": [%s]}', 0, ["root is not an array"], 2.5),
    ],
)
def test_large_json_file_is_decoded_incrementally(
    spark, monkeypatch, outline, records, reasons, most_per_byte
):
    element = json.dumps({"customer_id": 1, "rating": 4, "comments": "Fine. " * 50})
    text = outline % ",".join(['{"comments": "📦"}', *[element] * 29_999])
    *result, peak_bytes = profile_file_split(spark, monkeypatch, read_web_json, text)
    assert result == [records, reasons]
    assert peak_bytes < most_per_byte * len(text)


def test_json_elements_are_independent_of_block_size(monkeypatch):
    texts = [
        "-12.50e+10",
        "1" * 40,
        "true",
        "null",
        f'"{"é📦" * 20}"',
        r'"\ud83d\udce6\\"',
        '{"a]" : [1, {}]}',
    ]
    content = memoryview(f" [ {(' ' * 20 + ', ').join(texts)} ] ".encode())
    expected = [
        (json.loads(text, parse_int=str, parse_float=str), text) for text in texts
    ]
    for block_size in range(4, len(content) + 1):
        monkeypatch.setattr(json_files, "_BLOCK_BYTES", block_size)
        assert list(json_files.read_elements(content)) == expected


@pytest.mark.parametrize(
    "ending",
    [b"tru]", b'{"a" 1}]', b'"left open' * 5, b'"\\x"]', b"oops" * 9 + b'"\xe9"]', b""],
)
def test_json_errors_report_file_position_regardless_of_block_size(monkeypatch, ending):
    content = '[\n{"é": "📦"},\n\n "ü", ['.encode() + ending
    with pytest.raises(ValueError) as expected:
        json.loads(content.decode())
    for block_size in range(4, len(content) + 1):
        monkeypatch.setattr(json_files, "_BLOCK_BYTES", block_size)
        with pytest.raises(ValueError) as actual:
            list(json_files.read_elements(memoryview(content)))
        assert str(actual.value) == str(expected.value)


def test_deeply_nested_object_is_distinguished_from_malformed_json(spark):
    nested = '{"é": [1, ' * 50_000 + "2" + "]}" * 50_000
    files_df = files(spark, nested, nested.replace("2", "é"))
    assert get_skip_reasons("web", files_df) == {
        1: "root is not an array",
        2: "parse error",
    }


def test_xml_outside_top_level_reviews_is_not_retained_in_memory(spark, monkeypatch):
    review = "<review><rating>4</rating></review>"
    text = (
        f"<export>{review}<archive>{external_text(50_000)}</archive>{review}</export>"
    )
    *result, peak_bytes = profile_file_split(
        spark, monkeypatch, read_external_xml, text
    )
    assert result == [2, []]
    assert peak_bytes < len(text) / 2
