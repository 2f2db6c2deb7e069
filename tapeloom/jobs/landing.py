"""Pre-ingestion jobs that route raw messages by channel, filter by subscription and quarantine rejects."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import CHANNELS, Subscription
from tapeloom.operators.normalize import filter_subscribed
from tapeloom.operators.screening import (
    raise_if_rejected,
    filter_rejected,
    validate_messages,
)
from tapeloom.runtime import run_concurrently
from tapeloom.schemas import RAW_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.recording import parse_lines
from tapeloom.sources.table import Load, Table


@dataclass(frozen=True)
class RawTables:
    """One typed table per channel, in the layout expected by a ``Dataset`` at ``root``."""

    spark: SparkSession
    root: str

    def table(self, channel: str) -> Table:
        """Return the raw message table for a channel."""
        return Table(
            self.spark, f"{self.root}/raw_{channel}.parquet", RAW_SCHEMAS[channel]
        )


def store_lines(
    lines: DataFrame,
    raw_tables: RawTables,
    quarantine: Quarantine,
    load: Load | None = None,
) -> None:
    """Write each valid line to its channel's table with its line number as ``msg_no``, and quarantine the rest.

    Each write scans the input independently, so no caching is needed. A channel's scan parses only
    the lines that could contain the channel name, either literally or as Unicode escapes.
    """
    load = load or Load.of_input("recording", lines)

    def write_channel(channel: str) -> None:
        parsed_df = parse_lines(
            lines.filter(
                F.col("line").contains(f'"{channel}"') | F.col("line").contains("\\u00")
            )
        )
        messages = parsed_df.filter(F.col("channel") == channel).withColumnRenamed(
            "line_no", "msg_no"
        )
        raw_tables.table(channel).append(messages, load)

    quarantine_lines = partial(
        quarantine.lines().append, parse_lines(lines).filter("status != 'ok'"), load
    )
    run_concurrently(
        lines.sparkSession,
        [quarantine_lines, *(partial(write_channel, channel) for channel in CHANNELS)],
    )


def route_by_channel(
    feed: Dataset, subscription: Subscription, output_tables: RawTables
) -> None:
    """Copy subscribed messages to one table per channel, without transforming or validating them."""

    def copy_channel(channel: str) -> None:
        messages = feed.raw(channel)
        output_tables.table(channel).append(
            filter_subscribed(messages, subscription),
            Load.of_input("dispatch", messages),
        )

    run_concurrently(
        feed.spark,
        [partial(copy_channel, channel) for channel in subscription.channels],
    )


def quarantine_rejects(
    feed: Dataset,
    quarantine: Quarantine,
    channels: Sequence[str] = CHANNELS,
    *,
    strict: bool = False,
) -> None:
    """Quarantine every message that fails validation.

    With ``strict``, raise ``RejectedMessageError`` instead if any message is rejected.
    """

    def handle_rejects(channel: str) -> None:
        messages = feed.raw(channel)
        rejected_df = filter_rejected(
            validate_messages(messages, channel, feed.exchanges)
        )
        if strict:
            raise_if_rejected(rejected_df, channel)
        else:
            quarantine.messages(channel).append(
                rejected_df, Load.of_input("screening", messages)
            )

    run_concurrently(
        feed.spark, [partial(handle_rejects, channel) for channel in channels]
    )
