"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
import string
import uuid

from feedloom.llm.queries import secret_findings
from feedloom.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    create_corpus_folder,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def summarize_pattern_matches(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def find_high_entropy_secrets(spark, texts):
    scanned_rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    return [
        row.text[span.start : span.end]
        for row in scanned_rows
        for span in row.secrets
        if span.kind == "random"
    ]


def test_pattern_findings_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Passwd",
        ":",
        "=",
        " ",
        '"',
        "😀é",
        "\n",
        "abc",
        ACCESS_KEY,
        "AKIA",
        "0f" * 6,
    ]
    texts = [
        None,
        "",
        "token: token: abcdefgh",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    rows = list(
        enumerate(
            texts + [row[1] for row in read_parquet_rows(sample_dir, "documents")]
        )
    )
    result = secret_findings(
        spark, create_corpus_folder(spark, tmp_path, documents=rows)
    )
    assert_same_rows(
        result.drop("spans", "n_random"),
        (summarize_pattern_matches(*row) for row in rows),
    )


def test_detects_high_entropy_keys_across_formats(spark):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        string.ascii_letters,
    )
    keys = [
        rng.choice(["", "zz_"])
        + "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(24, 70)))
        for _ in range(600)
    ]
    detected = find_high_entropy_secrets(
        spark, (f"Voilà 😀 use {key}, please" for key in keys)
    )
    assert set(detected) <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_entropy_detection_ignores_digests_identifiers_and_prose(spark, sample_dir):
    non_secrets = [
        *(hashlib.new(name, b"x").hexdigest() for name in ("md5", "sha1", "sha256")),
        hashlib.sha1(b"y").hexdigest().upper(),
        f"/orders/{uuid.uuid5(uuid.NAMESPACE_DNS, 'x')}",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAzX9q7",
        "AbstractSingletonProxyFactoryBean get_customer_feedback_by_id_v2 /usr/lib/jvm/java-17-openjdk",
        "SSL_ERROR_WANT_X509_LOOKUP MAX_DECIMAL4_PRECISION /usr/local/lib/python2 _WIN32_SERVER_RELEASES",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ 0.71155_55687_43487_57815e-5",
        "Donaudampfschifffahrtsgesellschaft DE00123456789012345678",
    ]
    assert (
        find_high_entropy_secrets(
            spark,
            non_secrets
            + [row[1] for row in read_parquet_rows(sample_dir, "documents")],
        )
        == []
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "secret=abcdef"),
        (2, "secret=abcdef"),
        (3, "A" * 2_000_000 + " secret=abcdef"),
    ]
    result = scan_secrets(with_conflicting_columns(documents(spark, rows))).selectExpr(
        "doc_id", "get(secrets.value_start, 0)"
    )
    assert_same_rows(
        collect_rows(result), [(None, None), (1, None), (2, 7), (2, 7), (3, 2_000_008)]
    )
