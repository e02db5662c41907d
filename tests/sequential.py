"""Record-by-record versions of the jobs, in plain Python, to check the set-based ones against."""

import csv
import io
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import LOAD_DATE, SURVEY_HEADER

SURVEY_FIELDS = SURVEY_HEADER.split(",")
RECORD_FIELDS = ("customer_id", "rating", "comments")
PRODUCT_ID_BY_SOURCE = {"survey": 1, "web": 2, "external": 3}
RATING_RANGE = range(1, 6)


class InvalidFileError(Exception):
    """A file that is skipped whole; the arguments are the reason and the missing columns."""


class RawJsonNumber(Decimal):
    """A JSON number that remembers its spelling."""

    def __init__(self, text: str):
        self.text = text


def fold_case_and_accents(text: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text.casefold())
        if not unicodedata.combining(c)
    )


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    if text is None or not re.fullmatch("[+-]?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def day(text: str) -> date | None:
    parts = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return date(*map(int, parts.groups())) if parts else None
    except ValueError:
        return None


def parse_csv_rows(text: str) -> list[list[str]]:
    lines = io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    return [row for row in csv.reader(lines) if row]


def survey_entries(text: str) -> list[dict[str, str]]:
    header, *rows = parse_csv_rows(text) or [[]]
    if missing := [name for name in SURVEY_FIELDS if name not in header]:
        raise InvalidFileError("missing columns", ",".join(missing))
    bound = (dict(zip(header, row + [""] * len(header))) for row in rows)
    return [{name: values[name] for name in SURVEY_FIELDS} for values in bound]


def parse_strict_json(text: str) -> object:
    return json.loads(
        text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
    )


def web_entries(text: str) -> list[dict]:
    try:
        root = parse_strict_json(text)
    except ValueError:
        raise InvalidFileError("parse error", None) from None
    if not isinstance(root, list):
        raise InvalidFileError("root is not an array", None)
    return [element if isinstance(element, dict) else {} for element in root]


def external_entries(text: str) -> list[dict[str, str]]:
    def children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def leading_text(nodes):
        before_markup = takewhile(
            lambda n: n.nodeType != n.ELEMENT_NODE, nodes[0].childNodes if nodes else []
        )
        return "".join(
            node.data for node in before_markup if isinstance(node, minidom.Text)
        ).strip()

    try:
        root = minidom.parseString(text.encode()).documentElement
    except ExpatError:
        raise InvalidFileError("parse error", None) from None
    return [
        {name: leading_text(children(r, name)) for name in RECORD_FIELDS}
        for r in children(root, "review")
    ]


def parse_web_integer(value: object) -> int | None:
    if isinstance(value, bool | RawJsonNumber):
        return parse_integer(str(int(value)))
    return parse_integer(value.strip()) if isinstance(value, str) else None


def format_raw_value(value: object) -> str:
    if isinstance(value, list | dict):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=int)
    return value.text if isinstance(value, RawJsonNumber) else str(value)


@dataclass
class Record:
    """A feed record, converted, with what the strict rules hold against it: (rule, message) pairs."""

    entry: dict
    customer_id: int | None
    rating: int | None
    comments: str | None
    review_date: date | None
    faults: list[tuple[str, str]] = field(default_factory=list)
    source: str = ""
    place: tuple[int, int] = (0, 0)

    def expect(self, fine: object, rule: str, written: str) -> None:
        if not fine:
            self.faults.append((rule, f"{rule} '{written}'"))

    def fits_the_tables(self) -> bool:
        return self.rating in RATING_RANGE and None not in (
            self.customer_id,
            self.comments,
            self.review_date,
        )

    def faults_given(self, known_ids: Iterable[int]) -> list[tuple[str, str]]:
        if (
            self.source == "survey"
            or self.customer_id is None
            or self.customer_id in known_ids
        ):
            return self.faults
        label = (
            format_raw_value(self.entry["customer_id"])
            if self.source == "web"
            else self.customer_id
        )
        return [
            *self.faults,
            ("unknown customer", f"customer_id {label} not in customers table"),
        ]

    def review(self) -> tuple:
        return (
            self.customer_id,
            PRODUCT_ID_BY_SOURCE[self.source],
            self.rating,
            self.comments,
            self.review_date,
        )


def survey_record(entry: dict[str, str]) -> Record:
    bare = {name: value.strip() for name, value in entry.items()}
    record = Record(
        entry,
        parse_integer(bare["customer_id"]),
        parse_integer(bare["rating"]),
        bare["comments"],
        day(bare["review_date"]),
    )
    record.faults += [
        ("missing field", f"empty field '{name}'") for name in bare if not bare[name]
    ]
    local, _, domain = bare["email"].partition("@")
    addressable = (
        local
        and "." in domain[1:-1]
        and "@" not in domain
        and len(bare["email"].split()) == 1
    )
    for name, rule, fine in (
        ("email", "invalid email", addressable),
        ("rating", "rating out of range", record.rating in RATING_RANGE),
        ("review_date", "invalid date", record.review_date),
        ("customer_id", "non-integer customer_id", record.customer_id is not None),
    ):
        record.expect(fine or not entry[name], rule, entry[name])
    return record


def web_record(entry: dict) -> Record:
    customer_id, rating, comments = map(entry.get, RECORD_FIELDS)
    comments = comments.strip() if isinstance(comments, str) else None
    record = Record(
        entry,
        parse_web_integer(customer_id),
        parse_web_integer(rating),
        comments,
        LOAD_DATE,
    )
    filled = {
        key: key in entry and format_raw_value(entry[key]).strip()
        for key in RECORD_FIELDS
    } | {"comments": comments}
    record.faults += [
        ("missing field", f"missing/empty key '{key}'")
        for key in filled
        if not filled[key]
    ]
    record.expect(
        "rating" not in entry or record.rating in RATING_RANGE,
        "rating out of range",
        format_raw_value(rating),
    )
    convertible = record.customer_id is not None
    record.expect(
        convertible or not filled["customer_id"],
        "non-integer customer_id",
        format_raw_value(customer_id),
    )
    return record


def external_record(entry: dict[str, str]) -> Record:
    customer_id, rating, comments = entry.values()
    record = Record(
        entry, parse_integer(customer_id), parse_integer(rating), comments, LOAD_DATE
    )
    record.faults += [
        ("missing field", f"missing <{name}>")
        for name in RECORD_FIELDS[:2]
        if not entry[name]
    ]
    record.expect(
        not rating or record.rating in RATING_RANGE, "rating out of range", rating
    )
    record.expect(
        not customer_id or record.customer_id is not None,
        "non-integer customer_id",
        customer_id,
    )
    return record


READERS = {
    "survey": (survey_entries, survey_record, 2),
    "web": (web_entries, web_record, 1),
    "external": (external_entries, external_record, 1),
}


def read_feed(
    source: str, file_rows: Iterable[tuple]
) -> tuple[list[Record], list[tuple]]:
    """A feed's records in arrival order, and its skipped files."""
    cut, convert, first_number = READERS[source]
    records, skipped = [], []
    for file_id, file_name, _, text in sorted(file_rows):
        try:
            for number, entry in enumerate(cut(text), first_number):
                records.append(convert(entry))
                records[-1].source, records[-1].place = source, (file_id, number)
        except InvalidFileError as why:
            skipped.append((source, file_id, file_name, *why.args))
    return records, skipped


class CustomerTable:
    """A customers table with a unique id and a unique email."""

    def __init__(self, rows: Iterable[tuple]):
        self.by_id = {row[0]: tuple(row) for row in rows}
        self.by_email = {
            fold_case_and_accents(row[2]): row[0]
            for _, row in sorted(self.by_id.items(), reverse=True)
        }

    def holder(self, row: tuple) -> int | None:
        return (
            row[0]
            if row[0] in self.by_id
            else self.by_email.get(fold_case_and_accents(row[2]))
        )

    def insert(self, row: tuple) -> bool:
        is_new = self.holder(row) is None
        if is_new:
            self.by_id[row[0]], self.by_email[fold_case_and_accents(row[2])] = (
                tuple(row),
                row[0],
            )
        return is_new

    def upsert(self, row: tuple) -> int:
        self.insert(row)
        target = self.holder(row)
        self.by_id[target] = (target, row[1], self.by_id[target][2], row[3])
        return target


def run_import(
    records: list[Record],
    customers: CustomerTable,
    reviews: list[tuple],
    strict: bool = True,
    in_turn: bool = False,
) -> tuple[list[Record], Counter]:
    """The records that become reviews, and counts by (source, outcome). Adds to ``customers``."""
    counts, candidates = Counter(), []
    for record in records:
        valid = not record.faults if strict else record.fits_the_tables()
        if valid and record.source == "survey":
            details = [record.entry[name] for name in ("name", "email", "region")]
            row = (
                record.customer_id,
                *(map(str.strip, details) if strict else details),
            )
            counts["survey", "customer"] += customers.insert(row)
        candidates.append(
            (record, valid and (not in_turn or record.customer_id in customers.by_id))
        )

    seen = {
        (row[1], fold_case_and_accents(row[6]), fold_case_and_accents(row[4]))
        for row in reviews
        if None not in (row[4], row[6])
    }
    added = []
    for record, valid in candidates:
        if not valid or record.customer_id not in customers.by_id:
            counts[record.source, "rejected"] += 1
        elif (
            key := (
                record.customer_id,
                record.source,
                fold_case_and_accents(record.comments),
            )
        ) in seen:
            counts[record.source, "duplicate"] += 1
        else:
            counts[record.source, "added"] += 1
            seen.add(key)
            added.append(record)
    return added, counts


def parse_staged_payload(
    payload: str | None,
) -> tuple[int | None, int | None, str | None]:
    """The customer id, rating and comments that a promotion reads from a payload."""

    def text(value: object) -> str | None:
        return (
            None
            if value is None
            else (
                json.dumps(value)
                if isinstance(value, bool)
                else format_raw_value(value)
            )
        )

    try:
        root = parse_strict_json(payload or "")
    except ValueError:
        root = None
    customer_id, rating, comments = map(
        text, map((root if isinstance(root, dict) else {}).get, RECORD_FIELDS)
    )
    return (
        parse_integer((customer_id or "").strip(" ")),
        parse_integer((rating or "").strip(" "), 32),
        comments,
    )


def replay_rekey_requests(
    ids: Iterable[int], requests: Iterable[tuple]
) -> tuple[dict[int, int], set[int]]:
    """Each original id's final id, and the ids of the refused requests."""
    holders = {number: number for number in ids}
    refused = set()
    for request_id, (kind, old, new) in sorted(
        {row[0]: row[1:4] for row in requests}.items()
    ):
        if (
            kind == "rekey"
            and old in holders
            and new is not None
            and new not in holders
        ):
            holders[new] = holders.pop(old)
        elif kind == "rekey":
            refused.add(request_id)
    return {original: final for final, original in holders.items()}, refused
