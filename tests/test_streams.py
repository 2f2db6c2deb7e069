"""Test that streaming results are unaffected by input splits, restarts and replayed batches."""

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapeloom.config import DATATYPES, Subscription
from tapeloom.operators.book_state import BOOK_ROW_SCHEMA
from tapeloom.operators.slices import MIN_ROWS_SETTING
from tapeloom.runtime import cached
from tapeloom.schemas import RAW_SCHEMAS, STORED_SCHEMAS
from tapeloom.sources.bus import Bus
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.files import Folder
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.table import Load, Table
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming import monitors, sessions
from tapeloom.streaming.books import BookBatchProcessor
from tapeloom.streaming.catalog import LIVE_TABLES, start_live_table
from tapeloom.streaming.change_log import COMPACT_EVERY_SETTING
from tapeloom.streaming.ingest import (
    Locations,
    ingest_channel,
    ingest_feed,
    load_topics,
)
from tapeloom.streaming.runner import MicroBatch, Run, stopping, await_queries
from tapeloom.streaming.state import StateTables
from tests.awkward_market import to_arrow_table
from tests.comparison import assert_same_rows, expected_rows
from tests.rows import at, delta, frame, snapshot, collect_tuples

NUM_PARTS = 3


class LandingZone:
    """An input directory that receives files incrementally, plus the outputs of the job that reads it."""

    def __init__(self, spark, root: Path) -> None:
        self.root = root
        self.feed = Dataset(spark, str(root / "landed")).streaming()
        self.locations = Locations.under(str(root))
        self.warehouse = Warehouse(spark, self.locations.tables)
        self.quarantine = Quarantine(spark, self.locations.quarantine)
        self.run = Run(self.locations.checkpoints)
        self.output = str(root / "output")

    def land(self, name: str, table, days_old: float = 0) -> None:
        folder = self.root / "landed" / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        path = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(table, folder / ".draft")
        os.utime(folder / ".draft", (time.time() - days_old * 86_400,) * 2)
        (folder / ".draft").rename(path)

    def land_messages(self, channel: str, *messages: dict, days_old: float = 0) -> None:
        defaults = {
            "exchange": "ALDER",
            "symbol": "BTC-USDT",
            "timestamp": 1.0,
            "receipt_timestamp": 1.0,
        }
        self.land(
            f"raw_{channel}",
            to_arrow_table(
                RAW_SCHEMAS[channel], [defaults | message for message in messages]
            ),
            days_old,
        )

    def in_parts(self, data_dir: str, ordered: bool) -> Iterator[int]:
        """Land the input data in parts, yielding after each. The second part's last batch is left uncommitted."""
        for part in range(NUM_PARTS):
            for name in ("raw_book", "raw_trades", "raw_ticker", "bus_messages"):
                table = pq.read_table(f"{data_dir}/{name}.parquet")
                table = table.sort_by(table.column_names[0]) if ordered else table
                part_size = table.num_rows // NUM_PARTS + 1
                self.land(name, table.slice(part * part_size, part_size))
            yield part
            if part == 1:
                self.forget_last_commits()

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
        for commits_dir in Path(self.locations.checkpoints).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_ingestion_recovers_from_restarts_and_failed_write(
    landing, awkward_dir, as_if_huge, monkeypatch
):
    original_append = Table.append

    def fail_for_factors(table: Table, *args) -> None:
        if table.path.endswith("factors"):
            raise OSError("storage is away")
        original_append(table, *args)

    for part in landing.in_parts(awkward_dir, ordered=True):
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "append", fail_for_factors)
                ingest_feed(landing.feed, landing.locations)
            assert not landing.feed.spark.streams.active
        ingest_feed(landing.feed, landing.locations)

    for datatype in DATATYPES:
        expected = expected_rows(f"{datatype}_ingest", awkward_dir)
        ingested_df = landing.warehouse.read(datatype).filter("ingest_ts is not null")
        assert_same_rows(ingested_df.select(*expected.column_names), expected)
    expected_rejects = expected_rows("feed_rejects", awkward_dir).to_pylist()
    for channel in RAW_SCHEMAS:
        quarantined = collect_tuples(
            landing.quarantine.messages(channel).read(),
            "msg_no",
            "exchange",
            "symbol",
            "reason",
        )
        assert quarantined == sorted(
            tuple(row.values())[1:]
            for row in expected_rejects
            if row["channel"] == channel
        )


def test_file_with_month_old_mtime_is_not_skipped(landing):
    for msg_no, days_old in enumerate([0, 30]):
        landing.land_messages(
            "trades",
            {"msg_no": msg_no, "price": msg_no, "amount": 1},
            days_old=days_old,
        )
        landing.land_messages(
            "book", snapshot([(msg_no, 1)], msg_no=msg_no), days_old=days_old
        )
        ingest_feed(
            landing.feed, landing.locations, Subscription(channels=["trades", "book"])
        )
    assert collect_tuples(landing.warehouse.read("trades", "l2"), "price") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_book_files_with_out_of_order_mtimes_are_batched_by_msg_no(
    landing, awkward_dir, monkeypatch
):
    messages = pq.read_table(f"{awkward_dir}/raw_book.parquet").sort_by("msg_no")
    for part in range(3):
        landing.land(
            "raw_book",
            messages.take(list(range(part, len(messages), 3))),
            days_old=part,
        )
    landed_bytes = sum(path.stat().st_size for path in landing.root.glob("landed/*/*"))
    original_call = BookBatchProcessor.__call__
    batch_sizes = []

    def fail_on_second_batch(processor: BookBatchProcessor, batch) -> None:
        batch_sizes.append((batch.number, batch.rows.count()))
        with monkeypatch.context() as patch:
            if len(batch_sizes) == 2:
                patch.setattr("tapeloom.streaming.books._advanced", None)
            original_call(processor, batch)

    monkeypatch.setattr(BookBatchProcessor, "__call__", fail_on_second_batch)
    rate_limited_feed = landing.feed.streaming(
        maxBytesPerTrigger=str(landed_bytes // 3 + 1)
    )
    subscription = Subscription(channels=["book"])
    with pytest.raises(StreamingQueryException):
        ingest_feed(rate_limited_feed, landing.locations, subscription)
    ingest_feed(landing.feed, landing.locations, subscription)

    assert [batch_id for batch_id, _ in batch_sizes] == [0, 1, 1, 2]
    assert max(row_count for _, row_count in batch_sizes) < 0.4 * len(messages)
    for datatype in ("l2", "factors"):
        expected = expected_rows(f"{datatype}_ingest", awkward_dir)
        assert_same_rows(
            landing.warehouse.read(datatype).select(*expected.column_names), expected
        )
    alerts_df = start_live_table(
        "gap_alerts", rate_limited_feed, str(landing.root)
    ).result()
    assert_same_rows(alerts_df, expected_rows("stream_gap_alerts", awkward_dir))


def test_loaded_messages_are_removed_from_topic_and_not_republished(spark, landing):
    bus = Bus(spark, landing.locations.topics, landing.quarantine)
    trades_df = frame(spark, RAW_SCHEMAS["trades"], [{"price": 1}])
    live_run = Run(landing.run.checkpoint, every="100 milliseconds")
    query = load_topics(
        bus.stream("trades"),
        landing.warehouse,
        landing.quarantine,
        live_run,
        ["trades"],
    )
    with stopping([query]):
        for load_name in ("first", "second", "third", "first"):
            bus.write("trades", trades_df, Load(load_name))
            query.processAllAvailable()
            query.processAllAvailable()
    assert not list(landing.root.glob("topics/trades/*/first-*"))
    assert bus.read().count() == landing.warehouse.read("trades").count() == 3


def test_book_ingestion_handles_empty_files_and_special_characters_in_filenames(
    landing,
):
    folder = landing.root / "landed" / "raw_book.parquet"
    subscription = Subscription(channels=["book"])
    folder.mkdir(parents=True)
    (folder / "empty.parquet").touch()
    ingest_feed(landing.feed, landing.locations, subscription)
    landing.land_messages("book", snapshot([(1, 1)], msg_no=1))
    (folder / "1.parquet").rename(folder / "restored [1] 100%.parquet")
    assert collect_tuples(
        ingest_feed(landing.feed, landing.locations, subscription).read("l2"), "price"
    ) == [(1,)]


def test_large_mid_price_does_not_overflow_and_round_trips_through_bus(landing):
    landing.land_messages("book", snapshot([(1e308, 1)], [(1.5e308, 1)], msg_no=1))
    warehouse = ingest_feed(
        landing.feed, landing.locations, Subscription(channels=["book"])
    )
    assert collect_tuples(warehouse.read("factors"), "mid_price") == [(1.25e308,)]


def test_ingestion_filters_by_subscription_and_depth(landing):
    book = {"bids": [(2, 1), (1, 1)], "asks": [(3, 1), (4, 1)]}
    landing.land_messages(
        "book",
        snapshot(msg_no=1, exchange="CEDAR", **book),
        snapshot(msg_no=2, exchange="CEDAR", symbol="ETH-USDT", **book),
        snapshot(msg_no=3, **book),
    )
    warehouse = ingest_feed(
        landing.feed,
        landing.locations,
        Subscription(["cedar"], ["BTC-USDT"], ["book"]),
        depth=1,
    )
    assert collect_tuples(warehouse.read(*DATATYPES), "table_name", "price") == [
        ("cedar_factors", None),
        ("cedar_l2_book", 2),
        ("cedar_l2_book", 3),
    ]
    assert collect_tuples(
        landing.quarantine.messages("book").read(), "msg_no", "reason"
    ) == [(3, "unknown_exchange")]


def test_running_stream_retains_idle_books_and_quarantines_out_of_order_messages(
    landing,
):
    landing.land_messages("book", snapshot(msg_no=10))
    live_run = Run(landing.run.checkpoint, every="100 milliseconds")
    query = ingest_channel(
        landing.feed,
        "book",
        landing.warehouse,
        landing.quarantine,
        live_run,
        book_datatypes=["l2"],
    )
    with stopping([query]):
        for messages in ([], [delta([(1, 1)], msg_no=9), delta([(2, 1)], msg_no=11)]):
            query.processAllAvailable()
            landing.land_messages("book", *messages)
        query.processAllAvailable()
        query.processAllAvailable()
    assert collect_tuples(landing.warehouse.read("l2"), "price") == [(2,)]
    assert collect_tuples(
        landing.quarantine.messages("book").read(), "msg_no", "reason"
    ) == [(9, "out_of_order")]


def test_book_processor_finds_snapshots_and_last_messages_in_one_pass(
    spark, landing, configure
):
    configure(MIN_ROWS_SETTING, 8)
    messages = [
        snapshot([(1, 1)], [(2, 1)]),
        *(delta([(1, amount)]) for amount in range(1, 60)),
    ]
    messages_df = frame(spark, RAW_SCHEMAS["book"], messages)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    batch = MicroBatch(
        messages_df.mapInArrow(count_rows, messages_df.schema),
        0,
        Load("step"),
        StateTables(landing.output),
    )
    BookBatchProcessor(landing.warehouse, landing.quarantine)(batch)
    expected_passes = [
        "cuts",
        "landmarks",
        "opening books",
        "replay",
        "final books",
        "rejects",
    ]
    assert rows_read.value <= len(expected_passes) * len(messages)
    assert landing.warehouse.read("l2").count() == len(messages) + 1


def test_book_state_persists_across_batches_with_null_keys_duplicates_and_empty_snapshots(
    spark, landing
):
    first_batch = [
        delta([(7, 1)], msg_no=1),
        snapshot([(1, 1)], msg_no=2, exchange="ALDER"),
        delta([(2, 1)], msg_no=3),
        *[snapshot([(3, 1)], msg_no=4)] * 2,
        delta([(4, 1), (None, 1)], msg_no=5, is_snapshot=None),
        snapshot([(1, 1)], msg_no=6, symbol=None),
        delta([(2, 1)], msg_no=7, symbol=None),
        snapshot([(1, 1)], msg_no=8, exchange=None),
        snapshot([(1, 1)], msg_no=9, symbol="EMPTIED"),
        snapshot(msg_no=10, symbol="EMPTIED"),
        delta([(1, 1)], msg_no=12, symbol="UNOPENED"),
    ]
    second_batch = [
        snapshot(msg_no=11, symbol="UNOPENED"),
        delta([(5, 1)], msg_no=13, symbol="EMPTIED"),
    ]
    processor = BookBatchProcessor(
        landing.warehouse, landing.quarantine, datatypes=["l2"]
    )
    state_tables = StateTables(landing.output)
    for batch_id, messages in enumerate([first_batch, second_batch]):
        processor(
            MicroBatch(
                frame(spark, RAW_SCHEMAS["book"], messages),
                batch_id,
                Load(f"step_{batch_id}"),
                state_tables,
            )
        )
    assert collect_tuples(
        state_tables.read(spark, "books", 1, BOOK_ROW_SCHEMA), "symbol", "price"
    ) == [
        ("BTC-USDT", None),
        ("BTC-USDT", 3),
        ("BTC-USDT", 4),
        ("EMPTIED", None),
        ("EMPTIED", 5),
    ]
    assert collect_tuples(
        landing.quarantine.messages("book").read(), "msg_no", "reason"
    ) == [
        (1, "no_snapshot"),
        (7, "no_snapshot"),
        (8, "unknown_exchange"),
        (11, "out_of_order"),
        (12, "no_snapshot"),
    ]


def test_factor_ingestion_caches_computed_factors_without_levels(landing, monkeypatch):
    cached_columns = []

    def spy_on_cached(df):
        cached_columns.append(set(df.columns))
        return cached(df)

    monkeypatch.setattr("tapeloom.streaming.books.cached", spy_on_cached)
    landing.land_messages("book", snapshot([(1, 1)], [(2, 1)], msg_no=1))
    ingest_args = (landing.warehouse, landing.quarantine, landing.run)
    await_queries(
        [ingest_channel(landing.feed, "book", *ingest_args, book_datatypes=["factors"])]
    )
    assert cached_columns == [{"msg_no", *STORED_SCHEMAS["factors"]}]


def test_factor_sampling_skips_duplicates_null_receipt_times_and_one_sided_books(
    spark, landing
):
    first_batch = [
        *[snapshot([(1, 1)], [(9, 1)], msg_no=1, receipt_timestamp=10.0)] * 2,
        delta([(2, 1)], msg_no=2, receipt_timestamp=None),
        delta([], [(9, 0)], msg_no=3, receipt_timestamp=12.0),
        snapshot([(7, 1)], [(9, 1)], msg_no=4, symbol=None),
    ]
    second_batch = [
        delta([(3, 1)], [(9, 1)], msg_no=5, receipt_timestamp=10.5),
        delta([(4, 1), (5, None)], msg_no=6, timestamp=None, receipt_timestamp=11.0),
    ]
    processor = BookBatchProcessor(
        landing.warehouse, landing.quarantine, datatypes=["factors"]
    )
    state_tables = StateTables(landing.output)
    for batch_id, messages in enumerate([first_batch, second_batch]):
        processor(
            MicroBatch(
                frame(spark, RAW_SCHEMAS["book"], messages),
                batch_id,
                Load(f"step_{batch_id}"),
                state_tables,
            )
        )
    factors_df = landing.warehouse.read("factors")
    assert collect_tuples(factors_df, "symbol", "best_bid") == [
        (None, 7),
        ("BTC-USDT", 1),
        ("BTC-USDT", 4),
    ]


def test_every_delivery_is_loaded_or_dead_lettered(spark, landing, awkward_dir):
    for _ in landing.in_parts(awkward_dir, ordered=False):
        await_queries(
            [
                load_topics(
                    landing.feed.deliveries(),
                    landing.warehouse,
                    landing.quarantine,
                    landing.run,
                )
            ]
        )
    expected = expected_rows("topic_table_load", awkward_dir)
    assert_same_rows(
        landing.warehouse.read(*DATATYPES).select(*expected.column_names), expected
    )
    deliveries_df = Dataset(spark, awkward_dir).deliveries()
    dead_letters_df = landing.quarantine.dead_letters().read()
    assert (
        deliveries_df.exceptAll(dead_letters_df.select(*deliveries_df.columns)).count()
        == expected.num_rows
    )
    assert dead_letters_df.count() + expected.num_rows == deliveries_df.count()
    assert set(collect_tuples(dead_letters_df, "reason")) == {
        ("unknown_topic",),
        ("malformed",),
        ("bad_value",),
    }


SQL_BY_LIVE_TABLE = {
    "trade_bars": "stream_trade_bars",
    "latency_windows": "stream_latency_monitor",
    "alignment_status": "stream_alignment_monitor",
    "latest_quotes": "stream_latest_quotes",
    "gap_alerts": "stream_gap_alerts",
    "sessions": "stream_feed_sessions",
    "quoted_trades": "stream_trades_with_quotes",
    "distinct_messages": "stream_bus_dedup",
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_reference_after_restarts(
    landing, awkward_dir, configure, name
):
    configure(COMPACT_EVERY_SETTING, 1)
    for _ in landing.in_parts(awkward_dir, ordered=name == "gap_alerts"):
        result_df = start_live_table(name, landing.feed, str(landing.root)).result()
    assert_same_rows(result_df, expected_rows(SQL_BY_LIVE_TABLE[name], awkward_dir))


def test_stream_restarts_after_crash_during_first_offset_log_write(landing):
    offsets_dir = Path(landing.run.checkpoint) / "offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.half-written.tmp").touch()
    landing.land_messages("ticker", {"msg_no": 1, "bid": 1, "ask": 2})
    assert (
        monitors.keep_latest_quotes(
            landing.feed.raw("ticker"), landing.output, landing.run
        )
        .result()
        .count()
        == 1
    )


def test_state_storage_is_bounded_across_runs_and_uncommitted_state_is_never_read(
    spark, tmp_path
):
    for version in range(5):
        state_tables = StateTables(str(tmp_path))
        state_tables.write("ids", version, spark.range(version))
    spark.range(9).write.mode("overwrite").parquet(str(tmp_path / "ids" / "slot-2"))
    assert len(list((tmp_path / "ids").iterdir())) == 3
    assert state_tables.read(spark, "ids", 4, {"id": "bigint"}).count() == 4
    with pytest.raises(RuntimeError, match="no ids of batch 5"):
        state_tables.read(spark, "ids", 5, {"id": "bigint"})


def test_late_message_merges_two_sessions_across_midnight(landing):
    for seconds in ([-4, 4], [0]):
        landing.land_messages(
            "trades",
            *({"receipt_timestamp": at(second).timestamp()} for second in seconds),
        )
        result_df = sessions.keep_sessions(
            landing.feed.messages(["trades"]), landing.output, landing.run
        ).result()
    assert collect_tuples(
        result_df, "first_receipt_ts", "last_receipt_ts", "messages"
    ) == [(at(-4), at(4), 3)]


@pytest.mark.parametrize("name", ["trade_bars", "sessions", "quoted_trades"])
def test_new_trade_appends_one_row_without_listing_other_partitions(
    landing, monkeypatch, name
):
    def make_trade(msg_no: int, seconds: float) -> dict:
        timestamps = dict.fromkeys(
            ["timestamp", "receipt_timestamp"], at(seconds).timestamp()
        )
        return {"msg_no": msg_no, "price": 1, "amount": 1, **timestamps}

    landing.land_messages(
        "trades", *(make_trade(msg_no, 600 * msg_no) for msg_no in range(30))
    )
    landing.land_messages("ticker")
    landing.land_messages("book")
    start_live_table(name, landing.feed, str(landing.root)).result()
    files_before = set(landing.root.glob("live/*/*/*.parquet"))

    original_scan, scanned_paths = Table._scan, []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    original_find, glob_patterns = Folder.find, []
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: glob_patterns.append(pattern)
        or original_find(folder, pattern),
    )
    landing.land_messages("trades", make_trade(99, 10))
    await_queries([start_live_table(name, landing.feed, str(landing.root)).query])
    files_after = set(landing.root.glob("live/*/*/*.parquet"))
    assert (
        files_before < files_after
        and sum(
            pq.ParquetFile(path).metadata.num_rows
            for path in files_after - files_before
        )
        == 1
    )
    assert all("=" in path for path in scanned_paths) and not any(
        "=*" in pattern for pattern in glob_patterns
    )


def test_running_live_table_compacts_periodically(landing, configure):
    configure(COMPACT_EVERY_SETTING, 3)
    for msg_no in range(3):
        landing.land_messages(
            "trades", {"msg_no": msg_no, "price": 1 + msg_no, "amount": 1}
        )
    trades_df = landing.feed.streaming(maxFilesPerTrigger="1").raw("trades")
    bars_df = monitors.keep_trade_bars(trades_df, landing.output, landing.run).result()
    assert collect_tuples(bars_df, "open", "close", "trades", "vwap") == [(1, 3, 3, 2)]
    assert landing.feed.spark.read.parquet(landing.output).count() == 2
