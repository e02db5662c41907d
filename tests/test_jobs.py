"""End-to-end batch job tests on nine records. The customers and malformed files are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring_index

from feedloom.cli import main
from feedloom.plans import (
    imports,
    integration,
    maintenance,
    publishing,
    repair,
    retries,
    summaries,
)
from feedloom.plans.history import REVIEW_KEYS_TABLE
from feedloom.plans.recovery import FailingStore, Outage
from feedloom.plans.setup import STORE_TABLES, create_feedback_store
from feedloom.reports.audits import constraint_violations
from feedloom.reports.duplicates import duplicate_review_groups
from feedloom.schemas import HELD_RECORDS_TABLE, STAGING_TABLES
from feedloom.sources.store import Store
from tests.support import (
    LOAD_DATE,
    SURVEY_HEADER,
    assert_same_rows,
    build_file_rows,
    files,
    create_df,
    collect_rows,
    create_store,
    write_rows,
)

CATALOGUE = [
    (1, "Kettle", "Cookware", Decimal("24.50")),
    (2, "Lamp", "Lighting", Decimal("12.00")),
    (3, "Rug", "Home", Decimal("80.00")),
]
PAYLOADS = [
    {
        "customer_id": 1,
        "rating": 5,
        "comments": "Excellent help",
        "device": {"kind": "phone"},
    },
    {"customer_id": 2, "rating": 4, "comments": "Good value"},
    {"customer_id": 3, "rating": 2, "comments": "Came late"},
]
FEEDS = {
    "survey": f"""{SURVEY_HEADER}
1, Ada Quill ,ada@shop.example,North,5,Great kettle,2024-01-01
2,Ben Marsh,ben@shop.example,West,4,Quick delivery,2024-01-02
3,Cy Fenn,cy@shop.example,South,3,Average finish,2024-01-03
3,Renamed,cy@shop.example,South,1,  AVERAGE fínish,2024-01-04
4,Di Holt,ADA@shop.example,East,5,The email is taken,2024-01-05
5,Ed Voss,  ,,9,No good,2024-02-30
""",
    "web": json.dumps([*PAYLOADS, {"customer_id": 99, "rating": None}]),
    "external": "<reviews>"
    + "".join(
        "<review><customer_id>{customer_id}</customer_id><rating>{rating}</rating>"
        "<comments>{comments}</comments></review>".format(**payload)
        for payload in PAYLOADS
    )
    + "<review><customer_id>+00</customer_id></review></reviews>",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("feeds")
    for source, text in FEEDS.items():
        (root / source).mkdir()
        (root / source / "1-full").write_text(text, encoding="utf-8")
        (root / source / "2-empty").write_text("")
    return {source: str(root / source) for source in FEEDS}


@pytest.fixture(scope="module")
def imported(spark, folders, tmp_path_factory):
    """Return a shared store populated by one strict import. Tests that modify it must use the ``copy`` fixture."""
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    create_feedback_store(store, CATALOGUE)
    imports.ingest_strict(store, folders, LOAD_DATE)
    return store


def snapshot_store(store):
    return {name: sorted(collect_rows(store.read(name))) for name in STORE_TABLES}


@pytest.fixture
def copy(spark, imported, tmp_path):
    return create_store(spark, tmp_path, **snapshot_store(imported))


def test_import_populates_all_tables(imported):
    tables = snapshot_store(imported)
    assert [row[:2] for row in tables["customers"]] == [
        (1, "Ada Quill"),
        (2, "Ben Marsh"),
        (3, "Cy Fenn"),
    ]
    assert [row[:3] for row in tables["reviews"]] == [
        (n + 1, n % 3 + 1, n // 3 + 1) for n in range(9)
    ]
    assert tables["reviews"][2][3:] == (3, "Average finish", date(2024, 1, 3), "survey")
    assert tables["reviews"][8][3:] == (2, "Came late", LOAD_DATE, "external")
    assert [(n, json.loads(text)) for n, text in tables["raw_web_feedback"]] == list(
        enumerate(PAYLOADS, 1)
    )
    assert tables["raw_xml_reviews"] == [
        (1, 1, 5, "Excellent help"),
        (2, 2, 4, "Good value"),
        (3, 3, 2, "Came late"),
    ]


def test_import_logs_rejects_stats_and_summary(imported):
    survey_errors = "empty field 'email'; empty field 'region'; invalid email '  '; rating out of range '9'"
    web_errors = "missing/empty key 'comments'; rating out of range 'None'"
    assert_same_rows(
        imported.read("rejects").select(
            "level", "source", "file_name", "record_number", "reasons"
        ),
        [
            ("ERROR", "survey", "2-empty", None, "missing columns"),
            ("ERROR", "web", "2-empty", None, "parse error"),
            ("ERROR", "external", "2-empty", None, "parse error"),
            ("WARNING", "survey", "1-full", 6, "customer_id 4 not in customers table"),
            (
                "WARNING",
                "survey",
                "1-full",
                7,
                f"{survey_errors}; invalid date '2024-02-30'",
            ),
            (
                "WARNING",
                "web",
                "1-full",
                4,
                f"{web_errors}; customer_id 99 not in customers table",
            ),
            (
                "WARNING",
                "external",
                "1-full",
                4,
                "missing <rating>; customer_id 0 not in customers table",
            ),
        ],
    )
    stats = (
        imported.read("import_stats")
        .dropna(subset="logged_at")
        .drop("run_id", "logged_at")
    )
    assert_same_rows(
        stats,
        [
            ("survey", 6, 3, 3, 2, 1),
            ("web", 4, None, 3, 1, 0),
            ("external", 4, None, 3, 1, 0),
        ],
    )
    summary = dict(collect_rows(imported.read("load_summary"), "metric", "value"))
    assert (
        summary.items()
        >= {
            "reviews": 9,
            "orphaned_reviews": 0,
            "possible_duplicates": 0,
            "2 (Bad)": 2,
        }.items()
    )


@pytest.mark.parametrize("ingest", [imports.ingest_strict, imports.ingest_lenient])
def test_import_is_idempotent(imported, copy, folders, ingest):
    result = ingest(copy, folders, LOAD_DATE)
    assert snapshot_store(copy) == snapshot_store(imported)
    assert dict(collect_rows(result.stats, "source", "skipped_duplicate")) == {
        "survey": 4,
        "web": 3,
        "external": 3,
    }


def test_import_deduplication_reflects_inserts_and_deletes_by_other_jobs(spark, copy):
    def import_comments(*comments):
        feed = json.dumps(
            [
                {"customer_id": 1, "rating": 3, "comments": comment}
                for comment in comments
            ]
        )
        inserted_df = imports.import_feed(
            copy, "web", files(spark, feed), LOAD_DATE
        ).reviews
        return sorted(comment for (comment,) in collect_rows(inserted_df, "comments"))

    assert import_comments("a") == ["a"]
    assert import_comments("a", "b") == ["b"]
    with copy.change() as change:
        change.append(
            "reviews", create_df(spark, "reviews", [(50, 1, 2, 3, "C", None, "Web")])
        )
    assert import_comments("a", "b", "c", "d") == ["d"]
    assert copy.read(REVIEW_KEYS_TABLE).count() == copy.read("reviews").count() == 13
    with copy.change() as change:
        change.replace("reviews", change.read("reviews").filter("comments != 'a'"))
    assert import_comments("a", "b", "c", "d") == ["a"]


def test_import_after_compaction_writes_only_new_keys(spark, copy):
    def import_comment(comment):
        feed = files(
            spark, json.dumps([{"customer_id": 1, "rating": 3, "comments": comment}])
        )
        imports.ingest_strict(copy, {"web": feed}, LOAD_DATE)

    import_comment("a")
    with copy.change() as change:
        change.append(
            "reviews", create_df(spark, "reviews", [(50, 1, 2, 3, "A", None, "Web")])
        )
    maintenance.compact(copy)
    compacted = copy.snapshot()
    import_comment("b")
    assert copy.snapshot().written_since(compacted, REVIEW_KEYS_TABLE).count() == 1
    assert collect_rows(
        copy.snapshot().written_since(compacted, "reviews"), "review_id"
    ) == [(51,)]
    summary = dict(
        collect_rows(
            copy.snapshot().written_since(compacted, "load_summary"), "metric", "value"
        )
    )
    assert summary.items() >= {"total_reviews": 12, "possible_duplicates": 1}.items()


def test_retrying_held_records_matches_importing_survey_first(
    spark, imported, folders, tmp_path
):
    store = create_store(spark, tmp_path, products=CATALOGUE)
    unknown_customer_feed = files(
        spark,
        json.dumps(
            [{"customer_id": 77, "rating": 3, "comments": "Hello"}, PAYLOADS[0]]
        ),
    )
    imports.ingest_holding(
        store, {source: folders[source] for source in ("web", "external")}, LOAD_DATE
    )
    imports.ingest_holding(store, {"web": unknown_customer_feed}, LOAD_DATE)
    imports.import_feed(store, "survey", folders["survey"], LOAD_DATE)
    outcomes = (
        retries.retry_held_records(Store(spark, store.location), LOAD_DATE)
        .groupBy("outcome")
        .count()
    )
    assert dict(collect_rows(outcomes)) == {"added": 6, "duplicate": 1, "waiting": 1}
    assert collect_rows(
        retries.retry_held_records(store, LOAD_DATE), "customer_id", "outcome"
    ) == [(77, "waiting")]
    assert (
        snapshot_store(store) == snapshot_store(imported)
        and store.read(HELD_RECORDS_TABLE).count() == 1
    )


def test_large_export_ingestion_rejects_only_invalid_lines(spark, imported, tmp_path):
    (tmp_path / "survey.csv").write_text(FEEDS["survey"], encoding="utf-8")
    lines = [
        b"",
        b'{"customer_id": 1',
        b'{"comments": "\xff"}',
        *(json.dumps(payload).encode() for payload in PAYLOADS),
    ]
    (tmp_path / "web.jsonl").write_bytes(b"\n".join(lines))
    store = create_store(spark, tmp_path)
    result = imports.ingest_large_exports(
        store, str(tmp_path / "survey.csv"), str(tmp_path / "web.jsonl"), LOAD_DATE
    )
    assert snapshot_store(store)["reviews"] == snapshot_store(imported)["reviews"][:6]
    assert (
        snapshot_store(store)["raw_web_feedback"]
        == snapshot_store(imported)["raw_web_feedback"]
    )
    assert sorted(
        collect_rows(result.rejects.filter("source = 'web'"), "record_number")
    ) == [(1,), (2,), (3,)]


def test_repair_quarantines_full_rows_and_is_idempotent(spark, awkward_dir):
    store = Store.over(spark, awkward_dir, "customers", "products", "reviews")
    original_rows = set(collect_rows(store.read("reviews")))
    quarantined_count = (
        repair.repair_store(store)
        .filter("table_name = 'reviews' AND outcome = 'quarantined'")
        .count()
    )
    quarantined = store.read("quarantined_reviews").drop(
        "reason", "run_id", "logged_at"
    )
    assert (
        len(original_rows.intersection(collect_rows(quarantined)))
        == quarantined_count
        > 0
    )
    assert set(collect_rows(repair.repair_store(store), "outcome")) == {("kept",)}


def test_unrepairable_store_raises_without_committing(spark, tmp_path):
    store = create_store(spark, tmp_path, products=[(1, "Kettle"), (1, "Lamp")])
    with pytest.raises(repair.BeyondRepair, match="duplicate_primary_key"):
        repair.repair_store(store)
    assert store.snapshot().version == 1


def test_deduplication_leaves_no_duplicate_groups(spark, awkward_dir):
    store = Store.over(spark, awkward_dir, "reviews")
    assert (
        not duplicate_review_groups(store.read("reviews"))
        .filter("comments IS NULL")
        .isEmpty()
    )
    maintenance.remove_duplicate_reviews(store)
    assert duplicate_review_groups(store.read("reviews")).isEmpty()


def test_lenient_import_preserves_blank_and_untrimmed_fields(spark, tmp_path):
    store = create_store(spark, tmp_path)
    feed = files(
        spark,
        f"{SURVEY_HEADER}\n1, Ada ,no address,,5,,2024-1-1\n2,Ben,b,r,6,x,2024-1-1",
    )
    imports.ingest_lenient(store, {"survey": feed}, LOAD_DATE)
    assert collect_rows(store.read("customers")) == [(1, " Ada ", "no address", "")]
    assert collect_rows(store.read("reviews"), "review_id", "comments") == [(1, "")]


def test_product_id_can_be_derived_from_file_name(spark, copy):
    feed = files(spark, "[]", '[{"customer_id": 1, "rating": 3, "comments": "New"}]')
    product_ids = {"web": substring_index("file_name", "-", -1).cast("int") + 1}
    assert collect_rows(
        imports.ingest_strict(copy, {"web": feed}, LOAD_DATE, product_ids).reviews,
        "product_id",
    ) == [(3,)]


def test_resumed_import_matches_uninterrupted_import(
    spark, imported, folders, tmp_path
):
    store = create_store(spark, tmp_path, products=CATALOGUE)
    with pytest.raises(Outage):
        imports.ingest_resumable(FailingStore(store, changes=1), folders, LOAD_DATE)
    assert collect_rows(store.read("reviews"), "source") == [("survey",)] * 3
    assert store.read("raw_web_feedback").isEmpty()
    assert any("/raw_web_feedback/" in folder for folder in store.unused_folders())

    assert imports.ingest_resumable(
        Store(spark, store.location), folders, LOAD_DATE
    ) == ["web", "external"]
    assert (
        imports.ingest_resumable(Store(spark, store.location), folders, LOAD_DATE) == []
    )
    assert snapshot_store(store) == snapshot_store(imported)


def test_reports_are_published_and_overwritten(spark, copy, tmp_path):
    output = Store(spark, str(tmp_path / "reports"))
    assert len(publishing.publish_analysis_reports(copy, output.location)) == 13
    assert collect_rows(output.read("top_products"), "product_id", "avg_rating") == [
        (1, 4.0),
        (2, 3.67),
        (3, 3.67),
    ]
    assert collect_rows(output.read("complaint_keyword_counts")) == [
        (0, 2, 0, 0, 0, 0, 1, 9)
    ]
    expected_summary = [
        ("Positive", 6, 66.7),
        ("Negative", 2, 22.2),
        ("Neutral", 1, 11.1),
    ]
    assert collect_rows(output.read("sentiment_summary")) == expected_summary
    assert spark.table("v_analysis_full").count() == 9

    maintenance.delete_customers(
        copy, create_df(spark, "customer_requests", [(1, "delete", 3)])
    )
    publishing.publish_analysis_reports(copy, output.location)
    assert collect_rows(output.read("sentiment_summary")) == [("Positive", 6, 100.0)]


def test_integration_deduplicates_only_web_rows(spark, copy):
    imports.stage_survey_files(
        copy,
        files(spark, "".join(FEEDS["survey"].splitlines(keepends=True)[:4]) + "x,,,"),
    )
    staging = {source: copy.read(table) for source, table in STAGING_TABLES.items()}

    first_run = integration.integrate_staged_feedback(copy, staging, LOAD_DATE)
    assert_same_rows(
        first_run.reviews.select("review_id", "source"),
        enumerate(["survey"] * 3 + ["external"] * 3, 10),
    )
    quarantined = collect_rows(
        copy.read("quarantine"), "origin", "origin_id", "target", "reason"
    )
    assert sorted(quarantined) == [
        ("temp_survey", 4, target, "no customer_id")
        for target in ("customers", "reviews")
    ]
    assert (
        spark.table("v_full_feedback").count()
        == copy.read("reviews_with_customers").count()
        == 15
    )
    assert {report.__name__ for report in publishing.INTEGRATION_REPORTS} < set(
        copy.snapshot().tables
    )

    second_run = integration.integrate_all_sources(copy, staging, LOAD_DATE)
    assert second_run.status == "Integration complete"
    assert sorted(collect_rows(copy.read("reviews"), "review_id")) == [
        (review_id,) for review_id in range(1, 22)
    ]


def test_promote_web_is_idempotent(spark, tmp_path):
    store = create_store(spark, tmp_path, reviews=[(40, 9)])
    payloads = create_df(
        spark,
        "raw_web_feedback",
        enumerate(['{"customer_id": 1, "rating": 300}'] * 2 + ["[]"]),
    )
    inserted_df = integration.promote_web(store, payloads, LOAD_DATE)
    assert sorted(
        collect_rows(inserted_df, "review_id", "rating", "staged_rating")
    ) == [(41, 127, 300), (42, 127, 300)]
    assert collect_rows(store.read("quarantine"), "origin_id", "content") == [(2, "[]")]
    assert sorted(
        collect_rows(store.read("adjusted_ratings"), "review_id", "staged_rating")
    ) == [(41, 300), (42, 300)]
    assert integration.promote_web(store, payloads, LOAD_DATE).isEmpty()


def test_interrupted_delete_leaves_no_orphans(spark, imported, copy):
    with pytest.raises(Outage):
        requests = create_df(spark, "customer_requests", [(1, "delete", 3)])
        maintenance.delete_customers(FailingStore(copy, changes=0), requests)
    assert snapshot_store(copy) == snapshot_store(imported)


def test_rekey_preserves_all_columns_and_logs_rejected_requests(spark, imported, copy):
    requests = create_df(
        spark, "product_requests", [(1, "rekey", 1, 7), (2, "rekey", 2, 3)]
    )
    maintenance.rekey_products(copy, requests)
    assert snapshot_store(copy)["products"] == [*CATALOGUE[1:], (7, *CATALOGUE[0][1:])]
    expected = [
        (*row[:2], 7 if row[2] == 1 else row[2], *row[3:])
        for row in snapshot_store(imported)["reviews"]
    ]
    assert snapshot_store(copy)["reviews"] == expected
    assert collect_rows(copy.read("refused_requests"), "table_name", "request_id") == [
        ("products", 2)
    ]


def test_summary_refresh_applies_each_batch_once(spark, tmp_path):
    store = create_store(spark, tmp_path)
    batches = {
        name: create_df(
            spark, "reviews", [(1, 1, 1, rating, "", date(2024, 1, 9), None)]
        )
        for name, rating in (("first", 5), ("late", 2))
    }
    applied = [
        summaries.refresh_source_trend(store, name, batches[name])
        for name in ("first", "late", "first")
    ]
    assert applied == [True, True, False]
    assert collect_rows(summaries.read_source_trend(store)) == [
        ("2024-01", None, 2, 3.5)
    ]


def test_audit_detects_duplicate_keys_and_nulls(spark):
    customers = create_df(
        spark,
        "customers",
        [(1, "a", "a"), (1, None, "b"), (2, "c", None), (3, "d", None)],
    )
    reviews = create_df(spark, "reviews", [(1, 1, None, 9), (None, 1), (2, None)])
    assert_same_rows(
        constraint_violations(
            reviews, customers, create_df(spark, "products", [(4, None)])
        ),
        [
            ("customers", 1, "duplicate_primary_key"),
            ("customers", 1, "null_name"),
            ("customers", 2, "null_email"),
            ("customers", 3, "null_email"),
            ("products", 4, "null_name"),
            ("reviews", 1, "rating_out_of_range"),
            ("reviews", None, "null_review_id"),
            ("reviews", 2, "null_customer_id"),
        ],
    )


def test_cli_setup_import_and_sql(spark, folders, tmp_path, capsys):
    store, catalogue, output = (
        str(tmp_path / name) for name in ("store", "catalogue", "output")
    )
    write_rows(tmp_path / "catalogue", "products", CATALOGUE)
    main(["setup", store, catalogue])
    main(
        [
            "import",
            store,
            "--survey",
            folders["survey"],
            "--web",
            folders["web"],
            "--load-date",
            "2024-06-15",
        ]
    )
    assert "skipped_duplicate" in capsys.readouterr().out
    main(
        [
            "--output",
            output,
            "sql",
            store,
            "SELECT review_month, count(*) n FROM v_analysis_full GROUP BY 1",
        ]
    )
    assert_same_rows(spark.read.parquet(output), [("2024-01", 3), ("2024-06", 3)])


def test_cli_stage_integrate_and_watch(spark, folders, tmp_path, capsys):
    store = str(tmp_path / "store")
    write_rows(tmp_path / "inbox" / "first", "web_files", build_file_rows(FEEDS["web"]))
    main(["stage", store, folders["survey"]])
    main(["integrate", store, "--append-only"])
    main(["watch", store, "--web", str(tmp_path / "inbox")])
    main(["clean", store])
    main(["--output", str(tmp_path / "retried"), "retry", store])
    main(["compact", store])
    status, *unused_folders = capsys.readouterr().out.splitlines()
    assert status == "Integration complete"
    assert unused_folders == Store(spark, store).unused_folders() != []
    assert collect_rows(Store(spark, store).read("reviews"), "source") == [("web",)] * 3
