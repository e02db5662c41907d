"""Repair constraint violations in the core tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedloom.execution import run_concurrently, materialize, union_all
from feedloom.operators.repairs import (
    MERGED,
    QUARANTINED,
    repair_customers,
    repair_products,
    repair_reviews,
)
from feedloom.reports.audits import constraint_violations
from feedloom.schemas import CORE_TABLES, PRIMARY_KEYS
from feedloom.sources.store import Change, Store


class BeyondRepair(Exception):
    """A constraint violation, such as a duplicate primary key, cannot be repaired. Nothing was committed."""


def _write_repaired_table(change: Change, table: str, decided: DataFrame) -> DataFrame:
    """Write a repaired table and its quarantined rows, and return each row's outcome."""
    outcome = col("outcome")
    quarantined = decided.filter(outcome == QUARANTINED).select("before.*", "reason")
    run_concurrently(
        change.spark,
        lambda: change.replace(
            table, decided.filter(~outcome.isin(MERGED, QUARANTINED)).select("after.*")
        ),
        lambda: change.log(f"quarantined_{table}", quarantined),
    )
    log_columns = [
        name
        for name in ("customer_id", "product_id", "rating")
        if name in quarantined.columns
    ]
    return decided.select(
        lit(table).alias("table_name"),
        col("before")[PRIMARY_KEYS[table]].alias("row_id"),
        outcome,
        *(f"after.{name}" for name in log_columns),
    )


def repair_store(store: Store) -> DataFrame:
    """Repair customers, products and reviews in one transaction, and return every row's ``outcome``.

    Unrepairable rows are moved unchanged, with a reason, to ``quarantined_customers``
    and ``quarantined_reviews``. The written tables are audited before the commit.
    """
    with store.change() as change:
        customers, products, reviews = (
            change.read(name, lineage=True) for name in CORE_TABLES
        )
        repairs = {
            "customers": materialize(repair_customers(customers)),
            "products": repair_products(products),
        }
        repairs["reviews"] = materialize(
            repair_reviews(reviews, repairs["customers"], products)
        )
        outcomes = run_concurrently(
            store.spark,
            *(
                partial(_write_repaired_table, change, *entry)
                for entry in repairs.items()
            ),
        )
        violation, repair_log = run_concurrently(
            store.spark,
            constraint_violations(
                *map(change.read, ("reviews", "customers", "products"))
            ).first,
            lambda: change.log("repair_log", union_all(outcomes)),
        )
        if violation:
            raise BeyondRepair(
                f"Row {violation.row_id} of {violation.table_name}: {violation.violation}"
            )
        return repair_log
