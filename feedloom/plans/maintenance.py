"""Maintenance jobs that rewrite stored tables: cleaning, deleting and rekeying.

A parent table and its reviews are replaced in one transaction, so an interrupted job creates no orphans.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedloom.execution import run_concurrently
from feedloom.operators import cascades, cleaning, duplicates
from feedloom.operators.renumbering import renumber_at_once, renumber_in_order
from feedloom.plans.history import rows_unchanged
from feedloom.plans.publishing import LABEL_REPORTS, write_reports
from feedloom.schemas import PRIMARY_KEYS
from feedloom.sources.store import Change, Store

CLEANERS = {
    "customers": cleaning.fill_unknown_region,
    "reviews": cleaning.clean_reviews,
}


def _replace_tables(change: Change, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        change.spark,
        *(partial(change.replace, name, df) for name, df in tables.items())
    )


def clean_tables(store: Store, *table_names: str) -> None:
    """Fill missing regions in ``customers``, and clamp ratings and trim comments in ``reviews``."""
    with store.change() as change:
        cleaned = {
            name: CLEANERS[name](change.read(name, lineage=True))
            for name in table_names or CLEANERS
        }
        _replace_tables(change, cleaned)


def remove_duplicate_reviews(store: Store) -> None:
    """Deduplicate reviews, keeping the first occurrence, e.g. after a promotion without a duplicate check."""
    with store.change() as change:
        change.replace(
            "reviews",
            duplicates.remove_duplicate_reviews(change.read("reviews", lineage=True)),
        )


def unify_categories_and_sources(store: Store) -> dict[str, DataFrame]:
    """Standardize categories and sources to their most frequent spelling, and return the reports grouped by them.

    The tables and reports are written in one transaction.
    """
    with store.change() as change:
        standardized = {
            name: cleaning.standardize_labels(
                change.read(name, lineage=True), column, PRIMARY_KEYS[name]
            )
            for name, column in (("products", "category"), ("reviews", "source"))
        }
        _replace_tables(change, standardized)
        return write_reports(change, change, LABEL_REPORTS)


def _delete_with_cascade(
    store: Store, table_name: str, delete_fn: Callable, requests: DataFrame
) -> None:
    with store.change() as change:
        parent, reviews = delete_fn(
            change.read(table_name), change.read("reviews", lineage=True), requests
        )
        _replace_tables(change, {table_name: parent, "reviews": reviews})


def delete_customers(store: Store, requests: DataFrame) -> None:
    """Delete the requested customers and cascade the delete to their reviews."""
    _delete_with_cascade(store, "customers", cascades.delete_customers, requests)


def delete_products(store: Store, requests: DataFrame) -> None:
    """Delete the requested products and set ``product_id`` to null on their reviews."""
    _delete_with_cascade(store, "products", cascades.delete_products, requests)


def _rekey_with_cascade(
    store: Store, table_name: str, renumber_fn: Callable, requests: DataFrame
) -> None:
    with store.change() as change:
        df = change.read(table_name)
        key = PRIMARY_KEYS[table_name]
        id_mapping, rejected = renumber_fn(df, requests, key)
        parent, reviews = cascades.rekey(
            df, change.read("reviews", lineage=True), id_mapping, key
        )
        run_concurrently(
            store.spark,
            lambda: _replace_tables(change, {table_name: parent, "reviews": reviews}),
            lambda: change.log(
                "refused_requests", rejected.withColumn("table_name", lit(table_name))
            ),
        )


def rekey_customers(store: Store, requests: DataFrame) -> None:
    """Apply customer id changes in order, cascading to reviews. Log rejections to ``refused_requests``."""
    _rekey_with_cascade(store, "customers", renumber_in_order, requests)


def rekey_products(store: Store, requests: DataFrame) -> None:
    """Apply product id changes simultaneously, cascading to reviews. Log rejections to ``refused_requests``."""
    _rekey_with_cascade(store, "products", renumber_at_once, requests)


def compact(store: Store, small_bytes: int = 128 * 1024 * 1024) -> None:
    """Compact the small files left by streaming appends, without rewriting the bulk of each table."""
    with store.change() as change, rows_unchanged(change):
        run_concurrently(
            store.spark,
            *(partial(change.compact, name, small_bytes) for name in change.tables)
        )
