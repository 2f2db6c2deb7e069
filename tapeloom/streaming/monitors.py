"""Live feed aggregations. No watermark is used: messages arrive up to a day late and must not be dropped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, MINUTE, STALE_AFTER
from tapeloom.functions.market import has_valid_quote
from tapeloom.functions.times import floor_to_interval, latency_ms, millis_between
from tapeloom.operators.normalize import with_timestamps
from tapeloom.sources.table import Partitioning, Table, partition_by_day
from tapeloom.streaming.change_log import ChangeLog, make_merge_fn
from tapeloom.streaming.runner import LiveTable, Run, start

# Tables with one row per instrument have no time key to partition by, so they are hash-partitioned.
_NUM_SHARDS = 4
_SHARD_PARTITIONING = Partitioning(
    "shard", "bigint", lambda: F.pmod(F.xxhash64(*INSTRUMENT), F.lit(_NUM_SHARDS))
)

# A metric's aggregate function and its per-message input expression.
Metric = tuple[Callable[[str], Column], Column]


def keep_trade_bars(trades: DataFrame, path: str, run: Run) -> LiveTable:
    """Maintain one-minute OHLCV bars per instrument. A late trade updates the bar for its event time."""
    valid_trades = with_timestamps(
        trades.filter("timestamp > 0 and price > 0 and amount > 0")
    )
    keys = [*INSTRUMENT, "bar_start"]
    price = F.col("price")
    ordered_price = F.struct("event_ts", "msg_no", "price")
    metrics = {
        "first": (F.min, ordered_price),
        "high": (F.max, price),
        "low": (F.min, price),
        "last": (F.max, ordered_price),
        "trades": (F.sum, F.lit(1)),
        "volume": (F.sum, F.col("amount")),
        "turnover": (F.sum, price * F.col("amount")),
    }
    keyed_df = valid_trades.withColumn(
        "bar_start", floor_to_interval("event_ts", MINUTE)
    )
    ohlc_cols = ["first.price as open", "high", "low", "last.price as close"]
    return _start_aggregation(
        keyed_df, keys, metrics, path, run, partition_by_day("bar_start", "bar_date")
    ).shown_as(
        lambda bars: bars.selectExpr(
            *keys, *ohlc_cols, "trades", "volume", "turnover / volume as vwap"
        )
    )


def keep_latency_windows(
    books: DataFrame,
    path: str,
    run: Run,
    length: str = "1 hour",
    slide: str = "10 minutes",
) -> LiveTable:
    """Maintain book message latency metrics per instrument over sliding windows of receipt time."""
    keys = [*INSTRUMENT, "window_start"]
    metrics = {
        "messages": (F.sum, F.lit(1)),
        "negative_messages": (F.sum, (latency_ms() < 0).cast("int")),
        "total_ms": (F.sum, latency_ms().cast("double")),
        "max_latency_ms": (F.max, latency_ms()),
    }
    windowed_df = with_timestamps(books.filter("timestamp > 0")).withColumn(
        "window", F.window("receipt_ts", length, slide)
    )
    keyed_df = windowed_df.withColumn("window_start", F.col("window.start"))
    output_cols = [
        *keys,
        "messages",
        "negative_messages",
        "total_ms / messages as avg_latency_ms",
        "max_latency_ms",
    ]
    live_table = _start_aggregation(
        keyed_df,
        keys,
        metrics,
        path,
        run,
        partition_by_day("window_start", "window_date"),
    )
    return live_table.shown_as(lambda windows: windows.selectExpr(*output_cols))


def keep_alignment_status(
    messages: DataFrame, path: str, run: Run, tolerance: int = STALE_AFTER
) -> LiveTable:
    """Track whether the ``book`` or ``trades`` channel is lagging or missing for each instrument."""
    status_sql = f"""
        case
            when max_l2_ts is null then 'no_book'
            when max_trade_ts is null then 'no_trades'
            when lag_ms * 1000 >= {tolerance} then 'trades_behind'
            when lag_ms * 1000 <= -{tolerance} then 'book_behind'
            else 'aligned'
        end
    """
    metrics = {
        "max_l2_ts": (F.max, F.expr("if(channel = 'book', event_ts, null)")),
        "max_trade_ts": (F.max, F.expr("if(channel = 'trades', event_ts, null)")),
    }
    lag_ms = millis_between("max_trade_ts", "max_l2_ts")
    live_table = _start_aggregation(
        with_timestamps(messages.filter("timestamp > 0")),
        INSTRUMENT,
        metrics,
        path,
        run,
        _SHARD_PARTITIONING,
    )
    return live_table.shown_as(
        lambda df: df.withColumn("lag_ms", lag_ms).withColumn(
            "status", F.expr(status_sql)
        )
    )


def keep_latest_quotes(tickers: DataFrame, path: str, run: Run) -> LiveTable:
    """Maintain each instrument's latest quote by exchange time. Older quotes are counted but never replace it."""
    quotes = with_timestamps(tickers.filter("timestamp > 0").filter(has_valid_quote()))
    metrics = {
        "newest": (F.max, F.struct("event_ts", "msg_no", "bid", "ask")),
        "quotes": (F.sum, F.lit(1)),
    }
    output_cols = [
        *INSTRUMENT,
        "newest.msg_no",
        "newest.event_ts",
        "newest.bid",
        "newest.ask",
        "quotes",
    ]
    return _start_aggregation(
        quotes, INSTRUMENT, metrics, path, run, _SHARD_PARTITIONING
    ).shown_as(lambda df: df.select(*output_cols))


def _start_aggregation(
    stream: DataFrame,
    keys: Sequence[str],
    metrics: dict[str, Metric],
    path: str,
    run: Run,
    partitioning: Partitioning,
) -> LiveTable:
    """Maintain ``metrics`` per key by appending each batch's partial aggregates."""
    partials = stream.select(
        *keys, *(value.alias(name) for name, (_, value) in metrics.items())
    )
    merge_fn = make_merge_fn(
        keys, **{name: agg_fn for name, (agg_fn, _) in metrics.items()}
    )
    change_log = ChangeLog(
        Table(
            stream.sparkSession,
            path,
            dict(merge_fn(partials).dtypes),
            partitioning,
            keys,
        ),
        keys,
        merge_fn,
    )
    return LiveTable(
        start(partials, lambda batch: change_log.add(batch, batch.rows), run),
        change_log.read,
    )
