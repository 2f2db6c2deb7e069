"""Normalize raw feed messages into the flat, typed rows of the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.config import (
    BOOK_DEPTH,
    FACTOR_INTERVAL,
    IMBALANCE_LEVELS,
    INSTRUMENT,
    Subscription,
)
from tapeloom.functions.levels import best_levels, imbalance, is_two_sided, top_volume
from tapeloom.functions.times import from_epoch
from tapeloom.operators.book_replay import slice_messages, replay
from tapeloom.operators.book_state import explode_entries
from tapeloom.operators.slices import Slices
from tapeloom.operators.throttle import throttle
from tapeloom.runtime import materialize

BOOK_DATATYPES = ("l2", "factors")


def lowercase_exchange(messages: DataFrame) -> DataFrame:
    """Lowercase the exchange name to match instruments, topics and tables."""
    return messages.withColumn("exchange", F.lower("exchange"))


def with_timestamps(messages: DataFrame) -> DataFrame:
    """Lowercase the exchange and add ``event_ts`` and ``receipt_ts`` from the epoch timestamps."""
    return lowercase_exchange(messages).withColumns(
        {
            "event_ts": from_epoch("timestamp"),
            "receipt_ts": from_epoch("receipt_timestamp"),
        }
    )


def filter_symbols(messages: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter messages by exact symbol match, or return all of them if ``symbols`` is None."""
    return (
        messages if symbols is None else messages.filter(F.col("symbol").isin(*symbols))
    )


def filter_subscribed(messages: DataFrame, subscription: Subscription) -> DataFrame:
    """Filter messages to the subscribed exchanges and symbols without modifying them."""
    exchange_messages = messages.filter(
        F.lower("exchange").isin(*subscription.exchanges)
    )
    return filter_symbols(exchange_messages, subscription.symbols)


def trade_rows(trades: DataFrame) -> DataFrame:
    """Convert accepted trade messages to trade rows. The feed provides no trade ID or type."""
    columns = ["side", "price", "amount", "event_ts", "receipt_ts"]
    return with_timestamps(trades).select(
        *_metadata_columns(trades), *INSTRUMENT, *columns
    )


def ticker_rows(tickers: DataFrame) -> DataFrame:
    """Convert accepted ticker messages to ticker rows. Requires the ``last_price`` column."""
    columns = [
        "bid",
        "ask",
        F.col("last_price").alias("last"),
        "event_ts",
        "receipt_ts",
    ]
    return with_timestamps(tickers).select(
        *_metadata_columns(tickers), *INSTRUMENT, *columns
    )


def to_snapshot_rows(messages: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Return the top ``depth`` levels per side of every snapshot; ``level`` 1 is the best."""
    bids = best_levels("bids", "bid", depth)
    asks = best_levels("asks", "ask", depth)
    return _flatten_levels(messages.filter("is_snapshot"), bids, asks, "level")


def to_delta_rows(messages: DataFrame) -> DataFrame:
    """Return all delta entries with a price and amount, at any depth; ``entry_no`` is the array position."""
    rows = _flatten_levels(
        messages.filter("not is_snapshot"), F.col("bids"), F.col("asks"), "entry_no"
    )
    return rows.filter("price is not null and amount is not null")


def replay_for_datatypes(
    messages: DataFrame,
    datatypes: Sequence[str],
    depth: int = BOOK_DEPTH,
    slices: Slices | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Replay messages once to produce the input for ``to_level_rows``, ``compute_book_factors`` or both."""
    passthrough_cols = [
        "is_snapshot",
        "timestamp",
        "receipt_timestamp",
        "sequence_number",
        "checksum",
    ]
    return replay(
        messages,
        top=IMBALANCE_LEVELS if "factors" in datatypes else 0,
        shown=depth if "l2" in datatypes else 0,
        keep=[*_metadata_columns(messages), *passthrough_cols],
        slices=slices,
        marks=marks,
    )


def produces_level_rows() -> Column:
    """Return whether a replayed message is stored. A delta without a timestamp only updates the book."""
    return F.expr(
        "(is_snapshot or timestamp is not null)"
        " and array_size(bids_shown) + array_size(asks_shown) > 0"
    )


def to_level_rows(books: DataFrame) -> DataFrame:
    """Explode replayed messages into one row per visible level."""
    rows = explode_entries(
        books.filter(produces_level_rows()),
        F.col("bids_shown"),
        F.col("asks_shown"),
        *_metadata_columns(books),
        *INSTRUMENT,
        *_level_fields(),
        "is_snapshot",
        F.expr("if(is_snapshot, 'snapshot', 'delta') as type"),
    )
    return rows.drop("place")


def compute_book_factors(books: DataFrame) -> DataFrame:
    """Compute factors for every two-sided replayed book. A crossed book has a negative spread."""
    top_of_book = books.filter(is_two_sided()).select(
        *_metadata_columns(books),
        *INSTRUMENT,
        F.expr("get(bids, 0).price as best_bid"),
        F.expr("get(asks, 0).price as best_ask"),
        top_volume("bids").alias("bid_volume_5"),
        top_volume("asks").alias("ask_volume_5"),
        "checksum",
        _exchange_or_receipt_time().alias("event_ts"),
        from_epoch("receipt_timestamp").alias("receipt_ts"),
    )
    return top_of_book.withColumns(
        {
            "mid_price": F.expr("best_bid / 2 + best_ask / 2"),
            "spread": F.expr("best_ask - best_bid"),
            "imbalance_5": imbalance("bid_volume_5", "ask_volume_5"),
        }
    )


def to_factor_rows(messages: DataFrame, interval: int = FACTOR_INTERVAL) -> DataFrame:
    """Compute factor rows for a full recording, throttled to at least ``interval`` apart per instrument.

    Throttling uses receipt time, so a replay selects the same books as the live run.
    """
    slices = slice_messages(messages)
    factors = compute_book_factors(
        replay_for_datatypes(messages, ["factors"], slices=slices)
    )
    if slices.cuts:
        factors = materialize(factors)
    return throttle(factors, slices, "receipt_ts", interval, arranged=True)


def _metadata_columns(messages: DataFrame) -> list[str]:
    """Return the columns each row inherits from its message: msg_no and any streaming timestamps."""
    return [
        name
        for name in ("msg_no", "ingest_ts", "last_factor_ts")
        if name in messages.columns
    ]


def _exchange_or_receipt_time() -> Column:
    return from_epoch("if(timestamp != 0, timestamp, receipt_timestamp)")


def _level_fields() -> list[Column | str]:
    """Return the columns shared by all levels of a message. Only snapshots fall back to receipt time."""
    event_ts = F.when(F.col("is_snapshot"), _exchange_or_receipt_time())
    return [
        "checksum",
        F.col("sequence_number").alias("seq_id"),
        event_ts.otherwise(from_epoch("timestamp")).alias("event_ts"),
        from_epoch("receipt_timestamp").alias("receipt_ts"),
    ]


def _flatten_levels(
    messages: DataFrame, bids: Column, asks: Column, position_col: str
) -> DataFrame:
    rows = explode_entries(
        lowercase_exchange(messages),
        bids,
        asks,
        "msg_no",
        *INSTRUMENT,
        *_level_fields(),
    )
    level_cols = ["side", F.col("place").alias(position_col), "price", "amount"]
    return rows.select(
        "msg_no",
        *INSTRUMENT,
        *level_cols,
        "checksum",
        "seq_id",
        "event_ts",
        "receipt_ts",
    )
