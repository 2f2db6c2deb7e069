"""Backfill date partitions from recorded book messages, producing the same output as live ingestion.

A backfill overwrites entire event-date partitions, so the recording must fully cover every date it includes.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tapeloom.config import BOOK_DEPTH, FACTOR_INTERVAL, Subscription
from tapeloom.jobs.landing import quarantine_rejects
from tapeloom.operators.normalize import (
    to_factor_rows,
    to_level_rows,
    lowercase_exchange,
    replay_for_datatypes,
    filter_subscribed,
)
from tapeloom.operators.routing import with_ingest_ts
from tapeloom.runtime import materialize, run_concurrently
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.warehouse import Warehouse


def backfill_levels(
    feed: Dataset,
    warehouse: Warehouse,
    quarantine: Quarantine,
    depth: int = BOOK_DEPTH,
    ingest_ts: datetime | None = None,
) -> None:
    """Overwrite each date partition of the level tables for which the recording produces rows."""

    def rebuild_levels() -> None:
        books = materialize(
            with_ingest_ts(
                replay_for_datatypes(
                    _read_book_messages(feed, warehouse), ["l2"], depth
                ),
                ingest_ts,
            )
        )
        warehouse.replace_days("l2", to_level_rows(books))

    run_concurrently(
        feed.spark,
        [rebuild_levels, partial(quarantine_rejects, feed, quarantine, ["book"])],
    )


def backfill_factors(
    feed: Dataset,
    warehouse: Warehouse,
    interval: int = FACTOR_INTERVAL,
    ingest_ts: datetime | None = None,
) -> None:
    """Overwrite each date partition of the factor tables for which the recording produces rows."""
    factors = to_factor_rows(_read_book_messages(feed, warehouse), interval)
    warehouse.replace_days("factors", materialize(with_ingest_ts(factors, ingest_ts)))


def _read_book_messages(feed: Dataset, warehouse: Warehouse) -> DataFrame:
    return lowercase_exchange(
        filter_subscribed(feed.raw("book"), Subscription(warehouse.exchanges))
    )
