"""Fault injection: interrupt an import to verify that a restart completes it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date

from feedloom.plans.imports import ingest_resumable
from feedloom.sources.files import Files
from feedloom.sources.store import Change, Store


class Outage(Exception):
    """An injected failure used to test recovery."""


class FailingStore(Store):
    """A store that commits ``changes`` transactions, then fails the next between write and commit."""

    def __init__(self, store: Store, changes: int):
        super().__init__(store.spark, store.location)
        self._changes_left = changes

    @contextmanager
    def change(self) -> Iterator[Change]:
        with super().change() as change:
            yield change
            if self._changes_left == 0:
                raise Outage(f"Stopped before publishing run {change.run_id}")
        self._changes_left -= 1


def simulate_restart(
    store: Store, feeds: Mapping[str, Files], load_date: date, fail_after: int = 1
) -> None:
    """Import ``fail_after`` feeds and fail during the next, then restart the import and rerun it once more.

    Each run reopens the store, so recovery relies only on persisted state and the input files.
    """
    with suppress(Outage):
        ingest_resumable(FailingStore(store, fail_after), feeds, load_date)
    for _ in range(2):
        ingest_resumable(Store(store.spark, store.location), feeds, load_date)
