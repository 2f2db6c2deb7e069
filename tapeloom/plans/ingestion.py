"""Plans for ingesting the feed into tables, both end to end and as individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import CHANNELS, DATATYPES, INSTRUMENT, Subscription
from tapeloom.jobs.delivery import publish_feed
from tapeloom.jobs.landing import (
    RawTables,
    route_by_channel,
    quarantine_rejects,
    store_lines,
)
from tapeloom.operators.normalize import BOOK_DATATYPES, with_timestamps
from tapeloom.plans import PUBLISHED_AT
from tapeloom.runtime import new_scratch_dir, ensure_parallelism, union_all
from tapeloom.sources.bus import Bus
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.recording import PARSED_COLUMNS
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming.ingest import (
    Locations,
    ingest_channel,
    ingest_feed,
    load_topics,
)
from tapeloom.streaming.runner import Run, await_queries

MAJOR_PAIRS = Subscription(exchanges=["alder"], symbols=["BTC-USDT", "ETH-USDT"])


def feed_ingest_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all channels through topics into the tables and count rows by table, day and symbol."""
    warehouse = ingest_feed(
        Dataset(spark, data_dir).streaming(), _create_locations(spark)
    )
    return (
        warehouse.read(*DATATYPES)
        .groupBy("table_name", "event_date", "symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def trades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trades into the trade tables."""
    return _ingest_and_read(spark, data_dir, "trades")


def ticker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw quotes into the ticker tables, filling missing last prices from the raw message."""
    return _ingest_and_read(spark, data_dir, "ticker")


def l2_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream book messages into the L2 tables, filtering out updates beyond the depth limit."""
    return _ingest_and_read(spark, data_dir, "l2").drop("event_date")


def factors_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream book messages into the factor tables, throttled to one row per second per instrument."""
    return _ingest_and_read(spark, data_dir, "factors").drop("event_date")


def recorded_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a JSON Lines recording into typed raw tables and return each line with its parse status."""
    root = new_scratch_dir(spark, "recording")
    raw_tables = RawTables(spark, root)
    quarantine = Quarantine(spark, f"{root}/quarantine")
    store_lines(
        ensure_parallelism(Dataset(spark, data_dir).recorded_lines()),
        raw_tables,
        quarantine,
    )
    valid_dfs = [
        raw_tables.table(channel)
        .read()
        .selectExpr(
            "*", "msg_no as line_no", "'ok' as status", f"'{channel}' as channel"
        )
        for channel in CHANNELS
    ]
    return union_all([*valid_dfs, quarantine.lines().read()]).select(*PARSED_COLUMNS)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trade and ticker rows to their topics as JSON documents."""
    locations = _create_locations(spark)
    bus = Bus(spark, locations.topics, Quarantine(spark, locations.quarantine))
    publish_feed(Dataset(spark, data_dir), bus, PUBLISHED_AT)
    return bus.read().select("topic", "msg_no", "key", "value")


def topic_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream message bus deliveries into each topic's table, quarantining invalid records."""
    locations = _create_locations(spark)
    warehouse = Warehouse(spark, locations.tables)
    deliveries_df = Dataset(spark, data_dir).streaming().deliveries()
    quarantine = Quarantine(spark, locations.quarantine)
    run = Run(locations.checkpoints)
    await_queries([load_topics(deliveries_df, warehouse, quarantine, run)])
    loaded_df = warehouse.read(*DATATYPES)
    leading_cols = ["table_name", *INSTRUMENT, "side", "price", "amount"]
    timestamp_cols = ["event_ts", "receipt_ts", "ingest_ts"]
    return loaded_df.select(
        *leading_cols,
        *loaded_df.drop(*leading_cols, *timestamp_cols, "event_date").columns,
        *timestamp_cols,
    )


def subscription_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages for two major pairs on one exchange to per-channel directories."""
    raw_tables = RawTables(spark, new_scratch_dir(spark, "dispatch"))
    route_by_channel(Dataset(spark, data_dir), MAJOR_PAIRS, raw_tables)
    routed_df = with_timestamps(
        Dataset(spark, raw_tables.root).messages(MAJOR_PAIRS.channels)
    )
    return routed_df.select("channel", "msg_no", *INSTRUMENT, "receipt_ts")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw messages that cannot be ingested and return them with their rejection reasons."""
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    quarantine_rejects(Dataset(spark, data_dir), quarantine)
    return union_all(
        quarantine.messages(channel)
        .read()
        .select(F.lit(channel).alias("channel"), "msg_no", *INSTRUMENT, "reason")
        for channel in CHANNELS
    )


def _create_locations(spark: SparkSession) -> Locations:
    return Locations.under(new_scratch_dir(spark, "ingestion"))


def _ingest_and_read(spark: SparkSession, data_dir: str, datatype: str) -> DataFrame:
    locations = _create_locations(spark)
    warehouse = Warehouse(spark, locations.tables)
    channel = "book" if datatype in BOOK_DATATYPES else datatype
    query = ingest_channel(
        Dataset(spark, data_dir).streaming(),
        channel,
        warehouse,
        Quarantine(spark, locations.quarantine),
        Run(locations.checkpoints),
        book_datatypes=[datatype],
    )
    await_queries([query])
    return warehouse.read(datatype).drop("ingest_ts", "table_name")
