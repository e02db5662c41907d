"""End-to-end pipeline from feed files to the regional engagement report."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from feedloom.plans.imports import load_feeds
from feedloom.plans.maintenance import clean_tables
from feedloom.reports.customers import region_engagement
from feedloom.sources.files import Files
from feedloom.sources.store import Store


def files_to_region_engagement(
    store: Store, feeds: Mapping[str, Files], load_date: date
) -> DataFrame:
    """Import the feeds, clean the tables, and save and return ``region_engagement``.

    Each step commits separately and is idempotent, so an interrupted job can safely be rerun.
    """
    with store.change() as change:
        load_feeds(change, feeds, load_date)
    clean_tables(store)
    with store.change() as change:
        report = region_engagement(change.read("reviews"), change.read("customers"))
        return change.replace("region_engagement", report)
