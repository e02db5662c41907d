import random
import re

import pytest

from feedloom.llm.license_rules import default_rules, parse_rules
from feedloom.llm.license_scan import scan_licenses
from feedloom.llm.queries import license_findings
from tests.llm.corpus import (
    create_corpus_folder,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
 * that the following conditions are met: 1. Redistributions of source code must retain the above notice.
 * 2. Redistributions in binary form must reproduce the above notice."""

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": {
        "apache-2.0",
        "bsd-3-clause",
    },
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa-4.0"},
    "https://creativecommons.org/licenses/by-nd/2.5/": {"cc-by-nd-2.5"},
    "Creative Commons Attribution-ShareAlike License": {"cc-by-sa"},
    "the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "GNU Affero General Public License v3.0": {"agpl-3.0"},
    "GPLv2 only": {"gpl-2.0"},
    "# the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the"
    " License, or (at your option) any later version.": {"gpl-2.0-or-later"},
    "Mozilla Public Licence": {"mpl"},
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {
        "mpl-2.0"
    },
    BSD_LICENSE_TEXT: {"bsd-2-clause"},
    BSD_LICENSE_TEXT
    + " 3. No name may be used to endorse or promote products. All rights reserved.": {
        "bsd-3-clause",
        "all-rights-reserved",
    },
    "Tous droits réservés": {"all-rights-reserved"},
    "Er fährt mit Lizenz, the Apache helicopter has a general permit license, acc by 2": set(),
}


def detect_specific_licenses(spark, texts, rules=None):
    scanned_rows = scan_licenses(documents(spark, enumerate(texts)), rules).collect()
    return {
        row.text: {
            match.label
            for match in row.licenses.detections
            if match.evidence != "family"
        }
        for row in scanned_rows
    }


def summarize_family_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_FAMILIES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_assigns_most_specific_labels_to_notices(spark):
    assert detect_specific_licenses(spark, NOTICES) == NOTICES


def test_containment_overrides_priority_and_rules_require_keywords(spark):
    rules = parse_rules(
        "[text]\ninner b b c\nfirst d d e\ngated absent x y\n[hint]\nouter a a b c\nsecond e e f"
    )
    expected = {
        "a b c": {"outer"},
        "b c": {"inner"},
        "d e f": {"first"},
        "e f": {"second"},
        "x y": set(),
    }
    assert detect_specific_licenses(spark, expected, rules) == expected


def test_every_default_rule_pattern_contains_one_of_its_keywords():
    rules = default_rules()
    assert len(rules) > 300
    for rule in rules:
        normalized_pattern = re.compile(rule.pattern).pattern.replace(
            "licen[sc]e", "license"
        )
        assert any(keyword in normalized_pattern for keyword in rule.keywords), rule


def test_license_family_mentions_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = [
        "GNU general_public",
        "License",
        "MIT",
        "apache",
        "cc",
        "BY",
        "é",
        " ",
        "2.0",
        "lesser",
    ]
    texts = [
        None,
        "",
        *NOTICES,
        *(
            "".join(p + rng.choice(" -\n_ ") for p in rng.choices(parts, k=20))
            for _ in range(500)
        ),
    ]
    rows = list(
        enumerate(
            texts + [row[1] for row in read_parquet_rows(sample_dir, "documents")[:300]]
        )
    )
    result = license_findings(
        spark, create_corpus_folder(spark, tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:6] for row in result], (summarize_family_matches(*row) for row in rows)
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


@pytest.mark.parametrize("repeats", [1, 50_000])
def test_handles_edge_case_rows(spark, repeats):
    rows = [(None, None), (1, ""), *[(2, "MIT license " * repeats)] * 2]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    actual = collect_rows(
        scanned_df.selectExpr("doc_id", "licenses.n_words", "size(licenses.detections)")
    )
    assert_same_rows(
        actual, [(None, 0, 0), (1, 0, 0), *[(2, 2 * repeats, 2 * repeats)] * 2]
    )
