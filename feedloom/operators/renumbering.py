"""Accept or reject rekey (id change) requests.

Both strategies return a mapping (``old_id``, ``new_id``) for ``cascades.rekey`` and the rejected
requests (``request_id``, ``old_id``, ``new_id``, ``reason``).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    when,
)

from feedloom.execution import BLOCK_ROWS, run_concurrently, materialize, union_all
from feedloom.operators.chains import label_chains, replay_chains
from feedloom.operators.joins import lookup

MISSING_ID = "an id is missing"
OLD_ID_NOT_FOUND = "the old id does not exist"
NEW_ID_TAKEN = "the new id is taken"
NEW_ID_CONFLICT = "another request wants the new id"
SUPERSEDED = "a later request concerns the same id"

_REKEY_COLUMNS = ("request_id", "old_id", "new_id")
_ID_PREFIXES = ("old", "new")


def _extract_rekeys(requests: DataFrame, key: str) -> DataFrame:
    rekeys = requests.filter(col("request_kind") == "rekey")
    return (
        rekeys.select("request_id", key, f"new_{key}").toDF(*_REKEY_COLUMNS).distinct()
    )


def _join_on_old_and_new_ids(rekeys: DataFrame, id_attributes: DataFrame) -> DataFrame:
    """Left join ``id_attributes`` on the old and new ids, prefixing its columns with ``old_`` and ``new_``."""
    enriched = rekeys
    for prefix in _ID_PREFIXES:
        table = id_attributes.toDF(
            *(f"{prefix}_{column}" for column in id_attributes.columns)
        )
        enriched = lookup(
            enriched,
            table,
            f"{prefix}_id",
            "left",
            row_id="request_id",
            keys_like=rekeys,
        )
    return enriched


def renumber_at_once(
    table: DataFrame, requests: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Accept each row's latest request, unless the new id already exists or is requested for multiple rows."""
    rekeys = _join_on_old_and_new_ids(
        _extract_rekeys(requests, key),
        table.select(key, lit(True)).toDF("id", "exists"),
    )
    rekeys = materialize(rekeys)
    eligible = rekeys.filter(col("old_exists") & col("new_id").isNotNull())
    latest = eligible.groupBy("old_id").agg(
        F.max("request_id").alias("request_id"),
        max_by("new_id", "request_id").alias("new_id"),
    )
    non_conflicting = (
        latest.groupBy("new_id")
        .agg(
            F.max("request_id").alias("request_id"),
            (count("*") == 1).alias("unrivalled"),
        )
        .filter("unrivalled")
    )
    reason = (
        when(col("old_id").isNull() | col("new_id").isNull(), MISSING_ID)
        .when(col("old_exists").isNull(), OLD_ID_NOT_FOUND)
        .when(col("is_latest").isNull(), SUPERSEDED)
        .when(col("new_exists"), NEW_ID_TAKEN)
        .when(col("unrivalled").isNull(), NEW_ID_CONFLICT)
    )
    resolved = materialize(
        rekeys.join(
            latest.select("request_id", lit(True).alias("is_latest")),
            "request_id",
            "left",
        )
        .join(non_conflicting.drop("new_id"), "request_id", "left")
        .select(*_REKEY_COLUMNS, reason.alias("reason"))
    )
    is_rejected = col("reason").isNotNull()
    return resolved.filter(~is_rejected).select("old_id", "new_id"), resolved.filter(
        is_rejected
    )


def _find_independent_rekeys(pending: DataFrame, id_owners: DataFrame) -> DataFrame:
    """Resolve rekeys that no earlier pending request can affect, including the current owner of each old id.

    An id in use is unchanged until the first request to release it, and a free id until the first
    request to acquire it. Any number of requests for one id in use can therefore be rejected in one pass.
    """
    id_references = union_all(
        pending.select(f"{prefix}_id", "request_id").toDF("id", f"as_{prefix}")
        for prefix in _ID_PREFIXES
    )
    first_requests = id_references.groupBy("id").agg(
        F.min("as_old").alias("first_exit"), F.min("as_new").alias("first_entry")
    )
    unchanged_until = when(col("holder").isNull(), col("first_entry")).otherwise(
        col("first_exit")
    )
    id_states = first_requests.join(id_owners, "id", "left").select(
        "id", "holder", unchanged_until.alias("until")
    )

    old_state_known, new_state_known = (
        coalesce(col("request_id") <= col(f"{prefix}_until"), lit(True))
        for prefix in _ID_PREFIXES
    )
    reason = when(old_state_known & col("old_holder").isNull(), OLD_ID_NOT_FOUND).when(
        new_state_known & col("new_holder").isNotNull(), NEW_ID_TAKEN
    )
    return (
        _join_on_old_and_new_ids(pending, id_states)
        .filter(reason.isNotNull() | (old_state_known & new_state_known))
        .select(
            *_REKEY_COLUMNS, col("old_holder").alias("mover"), reason.alias("reason")
        )
    )


def _apply_rekeys_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    updated_owners: dict[int, int | None] = {}
    for batch in batches:
        source_owners, reasons = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("old_id", "new_id", "old_holder", "new_holder")
        )
        for old_id, new_id, old_id_owner, new_id_owner in zip(*columns):
            source_owner = updated_owners.get(old_id, old_id_owner)
            target_owner = updated_owners.get(new_id, new_id_owner)
            source_owners.append(source_owner)
            reasons.append(
                OLD_ID_NOT_FOUND
                if source_owner is None
                else None if target_owner is None else NEW_ID_TAKEN
            )
            if reasons[-1] is None:
                updated_owners[old_id], updated_owners[new_id] = None, source_owner
        yield (
            batch.select(_REKEY_COLUMNS)
            .append_column("mover", pa.array(source_owners, pa.int64()))
            .append_column("reason", pa.array(reasons, pa.string()))
        )


def _replay_rekeys(
    pending: DataFrame, id_owners: DataFrame, pending_count: int, block_rows: int
) -> DataFrame:
    schema = (
        "request_id bigint, old_id bigint, new_id bigint, mover bigint, reason string"
    )
    return replay_chains(
        _join_on_old_and_new_ids(pending, id_owners),
        "request_id",
        _apply_rekeys_in_order,
        schema,
        pending_count,
        block_rows,
    )


def _update_holders(id_owners: DataFrame, resolved: DataFrame) -> DataFrame:
    accepted = resolved.filter(col("reason").isNull()).withColumnRenamed(
        "mover", "holder"
    )
    latest_ids = accepted.groupBy("holder").agg(
        max_by("new_id", "request_id").alias("to")
    )
    return id_owners.join(latest_ids, "holder", "left").select(
        coalesce("to", "id").alias("id"), "holder"
    )


def _advance_rekey_state(
    pending: DataFrame, id_owners: DataFrame, resolved: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        pending.sparkSession,
        lambda: materialize(pending.join(resolved, "request_id", "left_anti")),
        lambda: materialize(_update_holders(id_owners, resolved)),
    )


def renumber_in_order(
    table: DataFrame, requests: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Replay requests in order. Each rekeys the current owner of the old id if the new id is free at that point.

    Only ids referenced by a request are tracked, each with its owner (``holder``, the row's original id).
    A parallel pass resolves all requests that do not depend on an earlier one. Chains and swaps are
    inherently sequential, so each is then replayed in order, in parallel with the others. Only a chain
    longer than ``block_rows`` needs another iteration.
    """
    rekeys = _extract_rekeys(requests, key)
    referenced_ids = rekeys.select(
        explode(array("old_id", "new_id")).alias(key)
    ).distinct()
    initial_owners = table.join(referenced_ids, key, "left_semi").select(
        col(key).alias("id"), col(key).alias("holder")
    )
    rekeys, id_owners = run_concurrently(
        table.sparkSession,
        lambda: materialize(rekeys),
        lambda: materialize(initial_owners),
    )

    has_both_ids = col("old_id").isNotNull() & col("new_id").isNotNull()
    pending = rekeys.filter(has_both_ids)
    resolved_dfs = [rekeys.filter(~has_both_ids).withColumn("reason", lit(MISSING_ID))]
    while True:
        resolved_dfs.append(materialize(_find_independent_rekeys(pending, id_owners)))
        pending, id_owners = _advance_rekey_state(pending, id_owners, resolved_dfs[-1])
        if not (pending_count := pending.count()):
            break
        pending = label_chains(
            pending,
            (col("old_id"), col("new_id")),
            "request_id",
            pending_count,
            block_rows,
        )
        resolved_dfs.append(
            _replay_rekeys(pending, id_owners, pending_count, block_rows)
        )
        pending, id_owners = _advance_rekey_state(pending, id_owners, resolved_dfs[-1])
        if pending_count <= block_rows:
            break

    mapping = (
        id_owners.filter(col("id") != col("holder"))
        .select("holder", "id")
        .toDF("old_id", "new_id")
    )
    return mapping, union_all(resolved_dfs).filter(col("reason").isNotNull()).select(
        *_REKEY_COLUMNS, "reason"
    )
