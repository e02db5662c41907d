"""Set up a feedback store and its views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedloom.reports.views import VIEWS, define_view
from feedloom.schemas import CORE_TABLES, EXTERNAL, STAGING_TABLES, TABLE_SCHEMAS, WEB
from feedloom.sources.store import Change, Store, register_base_views

STORE_TABLES = (*CORE_TABLES, STAGING_TABLES[WEB], STAGING_TABLES[EXTERNAL])


def create_tables(change: Change) -> None:
    """Create the three core and two staging tables if they do not exist."""
    for name in STORE_TABLES:
        change.create(name)


def seed_products(change: Change, catalogue: DataFrame | Iterable[tuple]) -> None:
    """Insert products whose id is not yet in the store. ``catalogue`` is a DataFrame or an iterable of tuples."""
    if not isinstance(catalogue, DataFrame):
        catalogue = change.spark.createDataFrame(
            list(catalogue), TABLE_SCHEMAS["products"]
        )
    new_products = catalogue.join(change.read("products"), "product_id", "left_anti")
    if not new_products.isEmpty():
        change.append("products", new_products)


def create_feedback_store(store: Store, catalogue: DataFrame | Iterable[tuple]) -> None:
    """Create the tables and seed the product catalogue. Idempotent: existing data is preserved."""
    with store.change() as change:
        create_tables(change)
        seed_products(change, catalogue)


def register_views(store: Store, *view_names: str) -> None:
    """Register the named views (all four by default) in the current session.

    The views reflect every change this session commits to the store, through any ``Store`` instance.
    Call this again to pick up changes from another application.
    """
    register_base_views(store.spark, store.snapshot().read, store.location)
    for name in view_names or VIEWS:
        define_view(store.spark, name)
