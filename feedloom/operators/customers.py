"""Merge incoming rows into a customers table with two unique keys: id and email.

Rows are applied in arrival order, and a skipped row does not reserve its keys. Given (1, a), (2, a),
(2, b), the first and third are inserted; deduplicating by id and then by email would drop the
third. Email comparison is case- and accent-insensitive.

Incoming rows contain ``CUSTOMER_FIELDS`` and ``position``, a unique value that sorts in arrival order.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from feedloom.execution import BLOCK_ROWS, materialize, union_all
from feedloom.functions.text import fold, null_to_empty
from feedloom.operators.chains import label_chains, replay_chains
from feedloom.operators.duplicates import keep_first_per_key
from feedloom.operators.joins import lookup

CUSTOMER_FIELDS = ("customer_id", "name", "email", "region")
_UNIQUE_KEYS = ("customer_id", "email_key")


def _with_email_key(df: DataFrame) -> DataFrame:
    return df.withColumn("email_key", null_to_empty(fold("email")))


def _drop_key_conflicts(
    candidates: DataFrame,
    existing_ids: DataFrame,
    existing_emails: DataFrame,
    keys_like: DataFrame,
) -> DataFrame:
    """Drop candidates whose id is in ``existing_ids`` or whose email is in ``existing_emails``."""
    for key, existing in zip(_UNIQUE_KEYS, (existing_ids, existing_emails)):
        candidates = lookup(
            candidates,
            existing.select(key),
            key,
            "left_anti",
            row_id="position",
            keys_like=keys_like,
        )
    return candidates


def _keep_first_on_both_keys(candidates: DataFrame) -> DataFrame:
    """Keep candidates that are the earliest for both their id and their email."""
    for first_positions in [
        candidates.groupBy(key).agg(F.min("position").alias("position"))
        for key in _UNIQUE_KEYS
    ]:
        candidates = candidates.join(first_positions, "position", "left_semi")
    return candidates


def _resolve_conflicts_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    used_ids, used_emails = set(), set()
    for batch in batches:
        accepted_mask = []
        for customer_id, email in zip(
            batch["customer_id"].to_pylist(), batch["email_key"].to_pylist()
        ):
            accepted_mask.append(
                customer_id not in used_ids and email not in used_emails
            )
            if accepted_mask[-1]:
                used_ids.add(customer_id)
                used_emails.add(email)
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))


def _resolve_key_conflicts(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Given candidates with unused ids and emails, return those that sequential inserts would accept.

    A parallel pass accepts candidates that are earliest on both keys and drops those that conflict with
    them. This resolves everything except conflict chains, however many rows share a key. Independent
    chains are then replayed in parallel. Only a chain longer than ``block_rows`` needs another iteration.
    """
    pending, accepted_dfs = materialize(candidates), []
    keys = xxhash64("customer_id"), xxhash64("email_key")

    def get_unresolved_candidates() -> DataFrame:
        return materialize(
            _drop_key_conflicts(pending, accepted_dfs[-1], accepted_dfs[-1], pending)
        )

    while True:
        accepted_dfs.append(materialize(_keep_first_on_both_keys(pending)))
        pending = get_unresolved_candidates()
        if pending_count := pending.count():
            pending = label_chains(pending, keys, "position", pending_count, block_rows)
            schema = pending.schema
            accepted_dfs.append(
                replay_chains(
                    pending,
                    "position",
                    _resolve_conflicts_sequentially,
                    schema,
                    pending_count,
                    block_rows,
                )
            )
        if pending_count <= block_rows:
            return union_all(accepted_dfs)
        pending = get_unresolved_candidates()


def with_first_email_holder(customers: DataFrame) -> DataFrame:
    """Add ``first_holder``: the lowest customer id with the same email, or null if the email is not shared."""
    shared_emails = (
        _with_email_key(customers.dropna(subset="email"))
        .groupBy("email_key")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    keyed = customers.withColumn("email_key", fold("email"))
    return lookup(keyed, shared_emails, "email_key", "left", row_id="customer_id").drop(
        "email_key", "holders"
    )


def insert_new_customers(
    incoming: DataFrame, customers: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows to insert: those sharing no id or email with a stored or previously inserted customer."""
    keyed = _with_email_key(incoming.select(*CUSTOMER_FIELDS, "position"))
    stored_emails = _with_email_key(customers).select("email_key").distinct()
    candidates = _drop_key_conflicts(
        keep_first_per_key(keyed, _UNIQUE_KEYS, ["position"]),
        customers,
        stored_emails,
        keyed,
    )
    return _resolve_key_conflicts(candidates, block_rows).select(
        *CUSTOMER_FIELDS, "position"
    )


def upsert_customers(
    incoming: DataFrame, customers: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Upsert the incoming rows and return the full customers table with an ``outcome`` column.

    Each row updates the name and region of the customer whose id matches when the row arrives, falling
    back to an email match (the lowest id if there are several). Unmatched rows are inserted.
    """
    keyed = _with_email_key(incoming.select(*CUSTOMER_FIELDS, "position"))
    inserted = insert_new_customers(incoming, customers, block_rows).withColumnRenamed(
        "position", "added_at"
    )
    all_customers = union_all([customers.select(*CUSTOMER_FIELDS), inserted])

    id_lookup = all_customers.select(
        "customer_id", "added_at", lit(True).alias("id_is_held")
    )
    email_lookup = (
        _with_email_key(all_customers)
        .groupBy("email_key")
        .agg(F.min("customer_id").alias("email_holder"))
    )
    matched = lookup(keyed, id_lookup, "customer_id", "left", row_id="position")
    matched = lookup(
        matched, email_lookup, "email_key", "left", row_id="position", keys_like=keyed
    )
    id_exists_on_arrival = col("id_is_held") & coalesce(
        col("added_at") <= col("position"), lit(True)
    )
    target_id = when(id_exists_on_arrival, col("customer_id")).otherwise(
        col("email_holder")
    )
    latest_updates = matched.groupBy(target_id.alias("customer_id")).agg(
        max_by(struct("name", "region"), "position").alias("update")
    )

    is_new = col("added_at").isNotNull()
    is_updated = col("update").isNotNull()
    merged_fields = coalesce("update", struct("name", "region"))
    outcome = (
        when(is_new, "inserted").when(is_updated, "updated").otherwise("untouched")
    )
    return all_customers.join(
        materialize(latest_updates), "customer_id", "left"
    ).select(
        "customer_id",
        merged_fields["name"].alias("name"),
        "email",
        merged_fields["region"].alias("region"),
        outcome.alias("outcome"),
    )
