"""Incremental load state: the existing review keys and each table's maximum id.

Computing these requires full table scans, so the store caches them with a bookmark. Later loads
read only the rows that any job has appended since that bookmark, unless the table was rewritten.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from feedloom.execution import run_concurrently
from feedloom.operators.duplicates import REVIEW_KEY, dedupe_reviews, get_review_keys
from feedloom.schemas import PRIMARY_KEYS
from feedloom.sources.store import Change

REVIEW_KEYS_TABLE = "distinct_review_keys"


def distinct_review_keys(change: Change) -> DataFrame:
    """Refresh and return the key index, a narrow table of the distinct keys of existing reviews."""
    indexed_up_to = change.marks.get(REVIEW_KEYS_TABLE)
    current_bookmark = change.bookmark("reviews")
    appended = change.appended_after("reviews", indexed_up_to)
    if appended is None:
        change.replace(
            REVIEW_KEYS_TABLE,
            get_review_keys(change.read("reviews"))
            .distinct()
            .sortWithinPartitions(*REVIEW_KEY),
        )
    elif indexed_up_to != current_bookmark:
        change.append(
            REVIEW_KEYS_TABLE,
            get_review_keys(
                dedupe_reviews(appended, change.read(REVIEW_KEYS_TABLE), ["review_id"])
            ),
        )
    change.marks[REVIEW_KEYS_TABLE] = current_bookmark
    return change.read(REVIEW_KEYS_TABLE)


def read_review_keys(change: Change, sources: Collection[str]) -> DataFrame:
    """Return the existing review keys for ``sources``, possibly including keys from other sources.

    A source's first import reads only that source's comments, unless the key index already exists.
    """
    imported_sources = set(change.marks.get("imported_sources", []))
    change.marks["imported_sources"] = sorted(imported_sources.union(sources))
    if REVIEW_KEYS_TABLE in change.tables or imported_sources.intersection(sources):
        return distinct_review_keys(change)
    return get_review_keys(change.read("reviews"), sources)


def append_new_reviews(change: Change, reviews: DataFrame) -> DataFrame:
    """Append already deduplicated reviews, and add their keys to the key index if it is up to date."""
    if REVIEW_KEYS_TABLE not in change.tables or change.marks[
        REVIEW_KEYS_TABLE
    ] != change.bookmark("reviews"):
        return change.append("reviews", reviews)
    written, _ = run_concurrently(
        change.spark,
        lambda: change.append("reviews", reviews),
        lambda: change.append(REVIEW_KEYS_TABLE, get_review_keys(reviews)),
    )
    change.marks[REVIEW_KEYS_TABLE] = change.bookmark("reviews")
    return written


def highest_id(change: Change, table: str) -> int:
    """Return the maximum id in a core or staging table, or 0 if it is empty."""
    mark_key = f"highest_id/{table}"
    bookmark, cached_max_id = change.marks.get(mark_key, (None, None))
    rows_to_scan = change.appended_after(table, bookmark)
    if rows_to_scan is None:
        rows_to_scan = change.read(table)
        cached_max_id = None
    max_id = rows_to_scan.agg(
        greatest(F.max(PRIMARY_KEYS.get(table, "id")), lit(cached_max_id))
    ).first()[0]
    change.marks[mark_key] = [change.bookmark(table), max_id]
    return max_id or 0


@contextmanager
def rows_unchanged(change: Change) -> Iterator[None]:
    """Preserve the cached load state across a block that moves rows between directories without modifying them."""
    tracked_tables = [
        table for table in change.tables if f"highest_id/{table}" in change.marks
    ]
    for table in tracked_tables:
        highest_id(change, table)
    if REVIEW_KEYS_TABLE in change.tables:
        distinct_review_keys(change)
    yield
    for table in tracked_tables:
        change.marks[f"highest_id/{table}"][0] = change.bookmark(table)
    if REVIEW_KEYS_TABLE in change.tables:
        change.marks[REVIEW_KEYS_TABLE] = change.bookmark("reviews")
