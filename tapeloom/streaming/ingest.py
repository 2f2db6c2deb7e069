"""Streaming ingestion: normalize raw messages, publish the rows to topics, and load the topics into tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.config import BOOK_DEPTH, DATATYPES, Subscription
from tapeloom.jobs.delivery import deliver_messages, store_documents, clear_parsed_text
from tapeloom.jobs.landing import RawTables, store_lines
from tapeloom.operators.normalize import BOOK_DATATYPES, filter_symbols
from tapeloom.operators.routing import decode, with_ingest_ts
from tapeloom.operators.screening import validate_messages
from tapeloom.runtime import cached, run_concurrently
from tapeloom.sources.bus import Bus
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.recording import number_lines
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming.books import POSITIONS_STATE, BookBatchProcessor
from tapeloom.streaming.ordered import start_ordered_stream
from tapeloom.streaming.runner import MicroBatch, Run, start, stopping, await_queries


@dataclass(frozen=True)
class Locations:
    """Output directories for ingestion."""

    tables: str
    topics: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        """Return locations with all four directories under ``root``."""
        return cls(
            *(
                f"{root}/{name}"
                for name in ("tables", "topics", "quarantine", "checkpoints")
            )
        )


def ingest_feed(
    feed: Dataset,
    locations: Locations,
    subscription: Subscription = Subscription(),
    depth: int = BOOK_DEPTH,
    trigger_interval: str | None = None,
) -> Warehouse:
    """Ingest a streaming ``feed``'s subscribed channels into their tables via their topics.

    With ``trigger_interval``, this runs until stopped; otherwise it returns once all landed messages are
    loaded. In both cases the next call resumes without losing or duplicating rows. Unsubscribed symbols are
    skipped, and messages from unsubscribed exchanges are quarantined.
    """
    warehouse = Warehouse(feed.spark, locations.tables, subscription.exchanges)
    quarantine = Quarantine(feed.spark, locations.quarantine)
    bus = Bus(feed.spark, locations.topics, quarantine, subscription.exchanges)
    run = Run(locations.checkpoints, trigger_interval)
    warehouse.provision()

    def start_channel(channel: str) -> None:
        publish_query = ingest_channel(
            feed,
            channel,
            bus,
            quarantine,
            run.part(channel),
            symbols=subscription.symbols,
            depth=depth,
        )
        queries.append(publish_query)
        if not trigger_interval:
            await_queries([publish_query])
        for datatype in BOOK_DATATYPES if channel == "book" else [channel]:
            documents = bus.stream(datatype, feed.stream_options)
            load_run = run.part(f"load_{datatype}")
            queries.append(
                load_topics(documents, warehouse, quarantine, load_run, [datatype])
            )

    with stopping() as queries:
        run_concurrently(
            feed.spark, [partial(start_channel, name) for name in subscription.channels]
        )
        await_queries(queries)
    return warehouse


def ingest_channel(
    feed: Dataset,
    channel: str,
    destination: Warehouse | Bus,
    quarantine: Quarantine,
    run: Run,
    *,
    symbols: Sequence[str] | None = None,
    book_datatypes: Sequence[str] = BOOK_DATATYPES,
    depth: int = BOOK_DEPTH,
) -> StreamingQuery:
    """Start a query that normalizes one channel of a streaming ``feed`` and writes to topics or directly to tables.

    Book messages are applied in ``msg_no`` order, regardless of file modification times or batching.
    """
    if channel == "book":
        processor = BookBatchProcessor(
            destination, quarantine, symbols, book_datatypes, depth
        )
        return start_ordered_stream(feed, channel, processor, run, POSITIONS_STATE)

    def deliver_batch(batch: MicroBatch) -> None:
        with cached(clear_parsed_text(batch.rows)) as validated_df:
            deliver_messages(validated_df, channel, destination, quarantine, batch.load)

    messages = with_ingest_ts(filter_symbols(feed.raw(channel), symbols))
    return start(
        validate_messages(messages, channel, destination.exchanges), deliver_batch, run
    )


def load_topics(
    deliveries: DataFrame,
    warehouse: Warehouse,
    quarantine: Quarantine,
    run: Run,
    datatypes: Sequence[str] = DATATYPES,
) -> StreamingQuery:
    """Start loading a stream with ``topic`` and ``value`` columns into the tables for ``datatypes``."""
    tables = warehouse.tables(datatypes)
    dead_letters = quarantine.dead_letters(datatypes)

    def write_batch(batch: MicroBatch) -> None:
        store_documents(batch.rows, tables, dead_letters, batch.load)

    text_df = deliveries.withColumn("value", F.col("value").cast("string"))
    return start(decode(text_df, warehouse.exchanges, datatypes), write_batch, run)


def land_recording(
    lines: DataFrame, raw_tables: RawTables, quarantine: Quarantine, run: Run
) -> StreamingQuery:
    """Start loading a ``read_text_lines`` stream into raw tables, numbering lines consecutively across batches."""

    def write_batch(batch: MicroBatch) -> None:
        state_df = batch.previous_state("lines", {"count": "bigint"})
        line_offset = state_df.agg(F.expr("coalesce(sum(count), 0)")).first()[0]
        store_lines(
            number_lines(batch.rows, line_offset), raw_tables, quarantine, batch.load
        )
        batch.save_state(
            "lines", batch.rows.agg((F.count("*") + line_offset).alias("count"))
        )

    return start(lines, write_batch, run)
