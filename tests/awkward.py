"""Small test tables covering edge cases. All names, addresses and malformed texts are synthetic.

The data is skewed: one customer, one product, one email and one comment each account for about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from tests.support import SURVEY_HEADER

STORED_IDS = [*range(1, 41), -7, 2**40]
NEW_IDS = [0, *range(100, 160), 2**41]
REGIONS = ["North", "North", "north", "Île", "Ile", "North ", " ", "", None, "R" * 51]
PHRASES = [
    "Arrived late and DAMAGED",
    "arrived LATE and damaged",
    "Great chocolate",
    "Café was good",
    "CAFE was good",
    "Cafe\N{COMBINING ACUTE ACCENT} was good",
    "Cafe\N{NO-BREAK SPACE}was good",
    "Average quality, poor price",
    "Slów service",
    'Broken "hinge", see\nphoto \\ <1> & more',
    "defective|slow delivery",
    "Excellent 👍 отлично",
    "",
    "fine " * 3000 + "but broken",
]
PADDING = ["", "", "", " ", "\t", "\N{IDEOGRAPHIC SPACE}", " \n"]
RAW_IDS = ["", " ", "x7", "7.0", "+3", "003", " 5 ", "9" * 20, "٣"]
RAW_RATINGS = ["", "  ", "0", "6", "+4", "04", " 2\t", "4.0", "five", "300"]
RAW_DATES = [
    "",
    " ",
    "2024-1-5",
    " 2024-02-29 ",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "5/1/2024",
    "2024",
]
JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "4.70",
        "-0.5",
        "4e0",
        "1E400",
        "9" * 20,
        "7",
        "-1",
        "300",
        "[1, 2]",
        '{"a": "é"}',
    ),
    *('""', '"  "', '" 3 "', '"+2"', '"4.7"', '"\\u00a02"', '"None"'),
]


class _EdgeCaseGenerator(random.Random):
    def rarely(
        self, alternatives: list, default: object, probability: float = 0.08
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def customer_id(self) -> int:
        return self.rarely([1], self.choice(STORED_IDS + NEW_IDS), 0.33)

    def email(self) -> str:
        address = f"renée{self.randrange(120)}@shop.example"
        variants = [
            address.upper(),
            address.replace("é", "e"),
            f" {address}",
            "",
            " ",
            "a@b",
            "a b@c.example",
        ]
        return self.rarely(
            ["nobody@kiosk.example"], self.rarely(variants, address, 0.3), 0.33
        )

    def comment(self) -> str:
        text = self.choice(PHRASES) + self.choice(["", f" {self.randrange(12)}"])
        return self.rarely(
            [PHRASES[0]], self.choice(PADDING) + text + self.choice(PADDING), 0.33
        )

    def rating(self) -> int | None:
        return self.rarely([None, -3, 0, 6, 127], self.randint(1, 5), 0.15)

    def day(self) -> date | None:
        return self.rarely(
            [None, date(2021, 12, 31)],
            date(2023, 10, 1) + timedelta(self.randrange(200)),
        )

    def survey_file(self) -> str:
        header = SURVEY_HEADER.split(",")
        header_variants = [
            header[::-1],
            ["extra", *header],
            header[1:],
            [*header, "rating"],
            ["Name", *header[2:]],
        ]
        header = self.rarely(header_variants, header, 0.4)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.randrange(25)):
            values = {
                "customer_id": self.rarely(RAW_IDS, self.customer_id()),
                "name": self.rarely(
                    ["", " Padded, Name "], f"Person {self.randrange(99)}"
                ),
                "email": self.email(),
                "region": self.rarely(REGIONS, "West", 0.2),
                "rating": self.rarely(RAW_RATINGS, self.randint(1, 5)),
                "comments": self.comment(),
                "review_date": self.rarely(RAW_DATES, "2024-05-17"),
            }
            row = [values.get(name, "x") for name in header]
            writer.writerow(self.rarely([[], row[:3], [*row, "surplus"]], row))
        content = buffer.getvalue()
        return self.rarely(
            [
                "",
                "\N{ZERO WIDTH NO-BREAK SPACE}" + content,
                content + '1,"never closed',
            ],
            content,
            0.2,
        )

    def element(self) -> str:
        members = [
            f'"customer_id": {self.rarely(JSON_VALUES, self.customer_id(), 0.15)}',
            f'"rating": {self.rarely(JSON_VALUES, self.randint(1, 5), 0.2)}',
            f'"comments": {self.rarely(["null", "12", "true", "[]"], json.dumps(self.comment()))}',
            '"device": {"rating": 9, "tags": ["]", "\\""]}',
        ]
        members = self.rarely(
            [members[1:], members[:2], [*members, '"rating": 1'], ['"Rating": 2']],
            members,
            0.15,
        )
        return self.rarely(
            ["null", "7", '"text"', "[]", "{}"], "{" + ", ".join(members) + "}"
        )

    def web_file(self) -> str:
        content = (
            " [\n"
            + " ,".join(self.element() for _ in range(self.randrange(25)))
            + "]\n"
        )
        return self.rarely(
            ["", content[:-9], content + "x", "{}", "[NaN]", "[1,]", "['a']", "null"],
            content,
            0.25,
        )

    def external_file(self) -> str:
        reviews = []
        for _ in range(self.randrange(25)):
            comment = self.comment()
            children = [
                f"<customer_id>{self.rarely(RAW_IDS, self.customer_id())}</customer_id>",
                f"<rating>{self.rarely(RAW_RATINGS, self.randint(1, 5))}</rating>",
                f"<comments>{self.rarely([f'<![CDATA[{comment}]]>', 'a<b>c</b>d'], escape(comment))}</comments>",
            ]
            children = self.rarely(
                [children[1:], children[:2], [*children, "<rating>9</rating>"]],
                children,
                0.15,
            )
            review = f'<review site="x">{"".join(children)}</review>'
            reviews.append(
                self.rarely(
                    [f"<old>{review}</old>", "<review/>", "<!-- note -->"], review
                )
            )
        content = f'<?xml version="1.0"?>\n<export>{"".join(reviews)}</export>'
        return self.rarely(
            ["", content[:-9], content + "x", "<a>&</a>", "<a/>"], content, 0.25
        )

    def files(self, generate_content) -> list[tuple]:
        start = datetime(2024, 5, 1, 23, 30, tzinfo=UTC)
        file_ids = [-1, *range(2, 60, 2), 2**35]
        return [
            (
                n,
                f"f{n % 7}",
                start + timedelta(hours=self.randrange(72)),
                generate_content(),
            )
            for n in file_ids
        ]

    def requests(self, ids: list[int]) -> list[tuple]:
        rows = []
        for index in range(1, 150):
            operation = self.rarely([None, "Rekey", "delete", "delete"], "rekey", 0.2)
            new_id = self.rarely([ids[-2]], self.choice(ids), 0.33)
            rows.append(
                (
                    index * 3,
                    operation,
                    self.rarely([None], self.choice(ids)),
                    self.rarely([None], new_id),
                )
            )
        return rows + rows[::10]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _EdgeCaseGenerator(seed)
    product_ids = [*range(1, 31), 2**33]
    categories = ["Toys"] * 6 + ["toys", "", None, "C" * 101]
    sources = ["survey", "web", "external"] * 4 + [
        "Web",
        "wéb",
        "web ",
        "web|defective",
        None,
        "s" * 51,
    ]

    def generate_customer(customer_id: int | None) -> tuple:
        name = rng.rarely(["N" * 101, "👍" * 100, ""], f"Person {rng.randrange(999)}")
        return customer_id, name, rng.email(), rng.choice(REGIONS)

    def inject_nulls(row: tuple) -> tuple:
        return tuple(rng.rarely([None], value, 0.04) for value in row)

    def generate_review(index: int) -> tuple:
        product_id = rng.rarely([1], rng.choice([*product_ids[:-3], None, 77]), 0.33)
        customer_id = rng.customer_id()
        comment = rng.rarely([None], rng.comment())
        return (
            index * 5,
            customer_id,
            product_id,
            rng.rating(),
            comment,
            rng.day(),
            rng.choice(sources),
        )

    def generate_payload() -> str | None:
        payload = rng.element().replace("1E400", "1E4")
        return rng.rarely(
            [
                None,
                "",
                payload[:-1],
                f"{payload} x",
                f"{payload},{payload}",
                "{'rating': 1}",
            ],
            payload,
        )

    return {
        "customers": [generate_customer(customer_id) for customer_id in STORED_IDS],
        "products": [
            (
                n,
                rng.rarely(["P" * 151], f"Item {n % 9}"),
                rng.choice(categories),
                Decimal(n % 97) / 4,
            )
            for n in product_ids
        ],
        "reviews": [generate_review(index) for index in range(-2, 900)],
        "survey_files": rng.files(rng.survey_file),
        "web_files": rng.files(rng.web_file),
        "external_files": rng.files(rng.external_file),
        "temp_survey": [
            (
                n * 2,
                *inject_nulls(
                    (
                        *generate_customer(rng.customer_id()),
                        rng.rating(),
                        rng.comment(),
                        rng.day(),
                    )
                ),
            )
            for n in range(400)
        ],
        "raw_web_feedback": [(n * 2, generate_payload()) for n in range(400)],
        "raw_xml_reviews": [
            (
                n * 2,
                *inject_nulls(
                    (
                        rng.customer_id(),
                        rng.rarely([999, -999], rng.rating()),
                        rng.comment(),
                    )
                ),
            )
            for n in range(400)
        ],
        "customer_requests": rng.requests([*STORED_IDS[:16], *NEW_IDS[:12]]),
        "product_requests": rng.requests([*product_ids, *range(70, 110)]),
    }
