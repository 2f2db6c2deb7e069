"""Stateless ingestion steps that run on a full table or a single streaming micro-batch."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.normalize import ticker_rows, trade_rows
from tapeloom.operators.routing import with_ingest_ts
from tapeloom.operators.screening import (
    filter_accepted,
    filter_rejected,
    validate_messages,
)
from tapeloom.runtime import cached, run_concurrently
from tapeloom.sources.bus import Bus
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.table import Load, Table
from tapeloom.sources.warehouse import Warehouse

_ROW_BUILDERS = {"trades": trade_rows, "ticker": ticker_rows}


def deliver_messages(
    validated_df: DataFrame,
    channel: str,
    destination: Warehouse | Bus,
    quarantine: Quarantine,
    load: Load | None = None,
) -> None:
    """Write accepted trades or tickers as normalized rows, and quarantine rejected messages in full.

    The input must be validated and have an ingest timestamp. Each write scans and filters it
    independently, so no caching is needed.
    """
    writes = [
        partial(
            destination.write,
            channel,
            _ROW_BUILDERS[channel](filter_accepted(validated_df)),
            load,
        ),
        partial(
            quarantine.messages(channel).append, filter_rejected(validated_df), load
        ),
    ]
    run_concurrently(validated_df.sparkSession, writes)


def publish_feed(feed: Dataset, bus: Bus, ingest_ts: datetime | None = None) -> None:
    """Publish all recorded trades and tickers, timestamped with ``ingest_ts`` or the current time.

    Reruns with the same ``ingest_ts`` are idempotent: they publish only what earlier runs did not.
    """
    run_ts = ingest_ts or datetime.now(timezone.utc)
    load = Load(f"publish_{run_ts:%Y%m%dT%H%M%S%f}")

    def publish_channel(channel: str) -> None:
        validated_df = validate_messages(
            with_ingest_ts(feed.raw(channel), run_ts), channel, bus.exchanges
        )
        deliver_messages(validated_df, channel, bus, bus.quarantine, load)

    run_concurrently(
        feed.spark, [partial(publish_channel, channel) for channel in _ROW_BUILDERS]
    )


def store_documents(
    decoded_df: DataFrame,
    tables: Mapping[str, Table],
    dead_letters: Table,
    load: Load | None = None,
) -> None:
    """Append each decoded record in a micro-batch to its target table, or to the dead-letter table if rejected."""
    with cached(clear_parsed_text(decoded_df)) as cached_df:
        writes = [
            partial(
                table.append,
                filter_accepted(cached_df).filter(F.col("table_name") == name),
                load,
            )
            for name, table in tables.items()
        ]
        writes.append(partial(dead_letters.append, filter_rejected(cached_df), load))
        run_concurrently(decoded_df.sparkSession, writes)


def clear_parsed_text(validated_df: DataFrame) -> DataFrame:
    """Set the raw JSON payload of accepted rows to null.

    The payload accounts for most of a row's size, and only the quarantine needs it after parsing.
    """
    payload_cols = [name for name in ("raw", "value") if name in validated_df.columns]
    return validated_df.withColumns(
        {name: F.expr(f"if(reason is null, null, {name})") for name in payload_cols}
    )
