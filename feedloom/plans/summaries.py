"""Summary tables updated incrementally from new batches, without rescanning historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.operators.totals import TOTAL_COLUMNS, sum_columns
from feedloom.reports.trends import monthly_totals, source_trend
from feedloom.sources.store import Change, Store

SOURCE_TREND_TABLE = "source_trend_totals"


def add_to_summary(
    change: Change, table_name: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Merge ``increments`` (one row per key) into a summary table whose non-key columns are all sums."""
    if table_name in change.tables:
        measures = [column for column in increments.columns if column not in keys]
        increments = (
            change.read(table_name)
            .unionByName(increments)
            .groupBy(*keys)
            .agg(*sum_columns(*measures))
        )
    change.replace(table_name, increments)


def refresh_source_trend(store: Store, batch_name: str, reviews: DataFrame) -> bool:
    """Merge a batch of reviews into the monthly totals per source; late rows count towards their review month.

    Idempotent: the batch name is committed with the totals, so a replay is a no-op that returns False.
    """
    batch_marker = f"{SOURCE_TREND_TABLE}/{batch_name}"
    with store.change() as change:
        if batch_marker in change.marks:
            return False
        totals = monthly_totals(reviews.dropna(subset="customer_id"), "source")
        add_to_summary(
            change,
            SOURCE_TREND_TABLE,
            totals.select("month", "source", *TOTAL_COLUMNS),
            ["month", "source"],
        )
        change.marks[batch_marker] = True
    return True


def read_source_trend(store: Store) -> DataFrame:
    """Return review volume and average rating per month and source from the stored totals."""
    return source_trend(store.read(SOURCE_TREND_TABLE))
