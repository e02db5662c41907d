"""Expected results, computed row by row, for the built-in queries that have no SQL equivalent."""

from collections import Counter, defaultdict
from functools import cache

from feedloom.equivalents import get_equivalent_sql
from tests import sequential
from tests.sequential import (
    PRODUCT_ID_BY_SOURCE,
    RECORD_FIELDS,
    RATING_RANGE,
    CustomerTable,
    Record,
    fold_case_and_accents,
    parse_integer,
)
from tests.support import LOAD_DATE, read_rows, run_sql

SOURCES = tuple(PRODUCT_ID_BY_SOURCE)
PUBLISHED_REPORTS = """
top_products complaint_keyword_counts complaints_by_category complaint_reviews review_sentiment sentiment_summary
sentiment_by_product monthly_trend quarterly_trend monthly_trend_by_source category_satisfaction region_engagement
integrity_audit
""".split()


@cache
def _read_feed(folder: str, source: str) -> tuple[list[Record], list[tuple]]:
    return sequential.read_feed(source, read_rows(folder, f"{source}_files"))


class Expected:
    """Expected rows for the tables in ``folder``, with one public method per query. Instances are single-use."""

    def __init__(self, folder: str):
        self._folder = folder
        self._customers = CustomerTable(read_rows(folder, "customers"))
        self._reviews = read_rows(folder, "reviews")
        self._next_id = max((row[0] for row in self._reviews), default=0) + 1

    def _records(self, *sources):
        return [
            record
            for source in sources
            for record in _read_feed(self._folder, source)[0]
        ]

    def _import(self, *sources, **options):
        return sequential.run_import(
            self._records(*sources), self._customers, self._reviews, **options
        )

    def _rejects(self, source):
        validated = (
            (record, record.faults_given(self._customers.by_id))
            for record in self._records(source)
        )
        return [
            (record, "; ".join(message for _, message in errors))
            for record, errors in validated
            if errors
        ]

    def _loaded(self, source, **options):
        return [
            (*record.place, *record.review(), source)
            for record in self._import(source, **options)[0]
        ]

    def _applicants(self):
        return [
            (row[0], row[1:5])
            for row in read_rows(self._folder, "temp_survey")
            if None not in row[1:4]
        ]

    def _staged(self, source):
        """Return staged rows as (staging ID, customer ID, product ID, rating, comments, date) tuples."""
        if source == "survey":
            return [
                (row[0], row[1], 1, *row[5:])
                for row in read_rows(self._folder, "temp_survey")
            ]
        if source == "web":
            payloads = read_rows(self._folder, "raw_web_feedback")
            rows = [
                (staging_id, *sequential.parse_staged_payload(payload))
                for staging_id, payload in payloads
            ]
        else:
            rows = read_rows(self._folder, "raw_xml_reviews")
        return [
            (*row[:2], PRODUCT_ID_BY_SOURCE[source], *row[2:], LOAD_DATE)
            for row in rows
        ]

    def read_survey_csv(self):
        return [
            (*record.place, *record.entry.values())
            for record in self._records("survey")
        ]

    def read_external_xml(self):
        return [
            (*record.place, *record.entry.values())
            for record in self._records("external")
        ]

    def read_web_json(self):
        for record in self._records("web"):
            comments = None if record.comments is None else record.entry["comments"]
            missing_fields = ",".join(
                key for key in RECORD_FIELDS if key not in record.entry
            )
            yield *record.place, record.customer_id, record.rating, comments, missing_fields

    def bulk_load_csv(self):
        for file_id, _, _, text in read_rows(self._folder, "survey_files"):
            for row_number, row in enumerate(sequential.parse_csv_rows(text)[1:], 2):
                row += [None] * 7
                raw_id, raw_rating, raw_date = (
                    (row[index] or "").strip() for index in (0, 4, 6)
                )
                yield file_id, row_number, parse_integer(raw_id), *row[
                    1:4
                ], parse_integer(raw_rating, 8), row[5], sequential.day(raw_date)

    def skipped_files(self):
        return [
            row for source in SOURCES for row in _read_feed(self._folder, source)[1]
        ]

    def survey_rejects(self):
        return [
            (*record.place, reason, record.entry["customer_id"])
            for record, reason in self._rejects("survey")
        ]

    def web_rejects(self):
        return [(*record.place, reason) for record, reason in self._rejects("web")]

    def external_rejects(self):
        return [(*record.place, reason) for record, reason in self._rejects("external")]

    def rejected_records(self):
        for source, file_id, file_name, reason, _ in self.skipped_files():
            yield "ERROR", source, file_id, file_name, None, reason
        for source in SOURCES:
            file_names = {
                row[0]: row[1] for row in read_rows(self._folder, f"{source}_files")
            }
            for record, reject_reason in self._rejects(source):
                yield "WARNING", source, record.place[0], file_names[
                    record.place[0]
                ], record.place[1], reject_reason

    def reject_reason_summary(self):
        for source in SOURCES:
            records = self._records(source)
            files_by_rule = defaultdict(list)
            for record in records:
                for rule in dict(record.faults_given(self._customers.by_id)):
                    files_by_rule[rule].append(record.place[0])
            for rule, file_ids in files_by_rule.items():
                per_thousand = (2000 * len(file_ids) + len(records)) // (
                    2 * len(records)
                )
                yield source, rule, len(file_ids), len(set(file_ids)), per_thousand / 10

    def stream_feed_health(self):
        for source in SOURCES:
            file_dates = {
                row[0]: row[2].date()
                for row in read_rows(self._folder, f"{source}_files")
            }
            daily_counts = [
                Counter(file_dates.values()),
                Counter(
                    file_dates[row[1]] for row in _read_feed(self._folder, source)[1]
                ),
                Counter(
                    file_dates[record.place[0]] for record in self._records(source)
                ),
                Counter(
                    file_dates[record.place[0]] for record, _ in self._rejects(source)
                ),
            ]
            yield from (
                (source, day, *(counts[day] for counts in daily_counts))
                for day in daily_counts[0]
            )

    def load_survey(self):
        return self._loaded("survey")

    def load_web(self):
        return self._loaded("web")

    def load_external(self):
        return self._loaded("external")

    def stream_ingest_survey(self):
        return self._loaded("survey", in_turn=True)

    def stream_ingest_feeds(self):
        return [
            (r.source, *r.place, *r.review())
            for r in self._import("web", "external")[0]
        ]

    def ingest_lenient(self):
        return [
            (r.source, *r.place, *r.review())
            for r in self._import(*SOURCES, strict=False)[0]
        ]

    def ingest_strict(self):
        return [
            (n, *r.review(), r.source)
            for n, r in enumerate(self._import(*SOURCES)[0], self._next_id)
        ]

    def retry_rejected_records(self):
        records = self._records("web", "external")
        unmatched_records = [
            r
            for r in records
            if not r.faults and r.customer_id not in self._customers.by_id
        ]
        inserted_keys = {(r.source, r.place) for r in self._import(*SOURCES)[0]}
        for r in unmatched_records:
            matched_outcome = (
                "added" if (r.source, r.place) in inserted_keys else "duplicate"
            )
            outcome = (
                matched_outcome if r.customer_id in self._customers.by_id else "waiting"
            )
            yield r.source, *r.place, r.customer_id, r.rating, r.comments, outcome

    def archive_web_payloads(self):
        return [(staging_id,) for staging_id, _ in enumerate(self._import("web")[0], 1)]

    def stage_external_rows(self):
        return [
            (n, r.customer_id, r.rating, r.comments)
            for n, r in enumerate(self._import("external")[0], 1)
        ]

    def import_stats(self):
        _, counts = self._import(*SOURCES)
        for source in SOURCES:
            outcomes = [
                counts[source, outcome]
                for outcome in ("added", "rejected", "duplicate")
            ]
            yield source, sum(outcomes), (
                counts[source, "customer"] if source == "survey" else None
            ), *outcomes

    def ingest_resume(self):
        inserted, counts = self._import(*SOURCES)
        for source in SOURCES:
            ratings = {
                n: r.rating
                for n, r in enumerate(inserted, self._next_id)
                if r.source == source
            }
            id_range = min(ratings, default=None), max(ratings, default=None)
            staged_count = 0 if source == "survey" else len(ratings)
            yield source, len(ratings), *id_range, sum(ratings.values()), counts[
                source, "customer"
            ], staged_count

    def files_to_region_engagement(self):
        inserted, _ = self._import(*SOURCES)
        regions = {
            customer_id: row[3] or "Unknown"
            for customer_id, row in self._customers.by_id.items()
        }
        customer_ratings = [(row[1], row[3]) for row in self._reviews] + [
            (r.customer_id, r.rating) for r in inserted
        ]
        for region, customer_count in Counter(regions.values()).items():
            ratings = [
                rating
                for customer_id, rating in customer_ratings
                if regions.get(customer_id) == region
            ]
            clamped = [
                min(max(rating, 1), 5) for rating in ratings if rating is not None
            ]
            mean = (
                (200 * sum(clamped) + len(clamped)) // (2 * len(clamped)) / 100
                if clamped
                else None
            )
            yield region, customer_count, len(ratings), mean, sum(
                rating >= 4 for rating in clamped
            )

    def insert_new_customers(self):
        staging_ids = {
            row[0]: staging_id
            for staging_id, row in self._applicants()
            if self._customers.insert(row)
        }
        return [
            (*row, staging_ids.get(row[0])) for row in self._customers.by_id.values()
        ]

    def upsert_customers(self):
        existing_ids = set(self._customers.by_id)
        upserted_ids = {self._customers.upsert(row) for _, row in self._applicants()}
        return [
            (
                *row,
                (
                    "inserted"
                    if key not in existing_ids
                    else "updated" if key in upserted_ids else "untouched"
                ),
            )
            for key, row in self._customers.by_id.items()
        ]

    def stream_customer_upserts(self):
        return [row[:4] for row in self.upsert_customers()]

    def integrate_all_sources(self):
        self.insert_new_customers()
        staged = [
            (source, *row)
            for source in ("web", "external")
            for row in self._staged(source)
        ]
        return [
            row
            for row in staged
            if row[2] in self._customers.by_id and row[4] in (None, *RATING_RANGE)
        ]

    def integrate_staged_feedback(self):
        self.upsert_customers()
        customers_by_id = self._customers.by_id
        web_reviewer_ids = {
            row[1]
            for row in self._reviews
            if fold_case_and_accents(row[6] or "") == "web"
        }
        rows = [("reviews", *row) for row in self._reviews]
        for source, table in zip(
            SOURCES, ("temp_survey", "raw_web_feedback", "raw_xml_reviews")
        ):
            eligible_ids = (
                customers_by_id.keys() - web_reviewer_ids
                if source == "web"
                else customers_by_id
            )
            rows += [
                (table, *row, source)
                for row in self._staged(source)
                if row[1] in eligible_ids
            ]
        for *ids, rating, comments, review_date, source in rows:
            customer = customers_by_id.get(ids[2])
            cleaned = (
                None if rating is None else min(max(rating, 1), 5)
            ), comments and comments.strip(" ")
            yield *ids, *cleaned, review_date, source, customer and customer[
                1
            ], customer and (customer[3] or "Unknown")

    def publish_analysis_reports(self):
        return [
            (name, run_sql(self._folder, get_equivalent_sql()[name]).num_rows)
            for name in PUBLISHED_REPORTS
        ]

    def rekey_customers(self):
        id_map, _ = sequential.replay_rekey_requests(
            self._customers.by_id, read_rows(self._folder, "customer_requests")
        )
        rekeyed_reviews = [
            ("reviews", row[0], id_map.get(row[1], row[1])) for row in self._reviews
        ]
        return [("customers", *pair) for pair in id_map.items()] + rekeyed_reviews
