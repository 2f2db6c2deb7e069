"""A live table of trades enriched with the prevailing quote as of each trade's exchange timestamp.

A stream-stream join would delay a trade until the watermark passed it, drop late quotes and match
each trade with every nearby quote. Instead, a trade is written immediately with the best match so far, and
is written again if a better match arrives later. Readers select the version with the latest quote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.market import has_valid_quote
from tapeloom.functions.times import interval_index, add_micros
from tapeloom.operators.asof import asof_join
from tapeloom.operators.normalize import with_timestamps
from tapeloom.operators.slices import COPY_NO_COL
from tapeloom.runtime import union_all
from tapeloom.sources.table import Table, partition_by_hour
from tapeloom.streaming.change_log import ChangeLog, make_merge_fn
from tapeloom.streaming.runner import MicroBatch, LiveTable, Run, start

_MESSAGE_FIELDS = {
    "msg_no": "bigint",
    "exchange": "string",
    "symbol": "string",
    "event_ts": "timestamp",
}
_TRADE_SCHEMA = {**_MESSAGE_FIELDS, "price": "double", "amount": "double"}
_QUOTE_SCHEMA = {**_MESSAGE_FIELDS, "bid": "double", "ask": "double"}

_ENRICHED_TRADE_SCHEMA = {
    **_TRADE_SCHEMA,
    "quote": "struct<event_ts:timestamp,msg_no:bigint,bid:double,ask:double>",
}


def keep_quoted_trades(
    trades: DataFrame, tickers: DataFrame, path: str, run: Run
) -> LiveTable:
    """Enrich each trade with the latest non-stale quote at or before it, or nulls if there is none."""
    layout = (partition_by_hour("event_ts", "event_hour"), [*INSTRUMENT, "event_ts"])
    merge_fn = make_merge_fn(
        list(_MESSAGE_FIELDS), price=F.max, amount=F.max, quote=F.max
    )
    trade_log = ChangeLog(
        Table(trades.sparkSession, path, _ENRICHED_TRADE_SCHEMA, *layout),
        ["msg_no"],
        merge_fn,
    )
    quote_history = Table(
        trades.sparkSession, f"{run.checkpoint}/tables/quotes", _QUOTE_SCHEMA, *layout
    )
    quote_log = ChangeLog(quote_history, ["msg_no"], merge=lambda quotes: quotes)

    def enrich_batch(batch: MicroBatch) -> None:
        trade_log.table.recover()
        new_trades = batch.rows.filter("bid is null").select(*_TRADE_SCHEMA)
        new_quotes = batch.rows.filter("bid is not null").select(*_QUOTE_SCHEMA)
        affected_trades = _read_nearby_rows(trade_log.table, new_quotes, STALE_AFTER)
        trades_to_enrich = new_trades.unionByName(
            affected_trades.select(*_TRADE_SCHEMA)
        )
        quotes = new_quotes.unionByName(
            _read_nearby_rows(quote_history, trades_to_enrich, -STALE_AFTER)
        )
        trade_log.add(batch, _with_quotes(trades_to_enrich, quotes))
        quote_log.add(batch, new_quotes)

    stream = union_all(
        [
            with_timestamps(trades.filter("timestamp > 0")).select(*_TRADE_SCHEMA),
            with_timestamps(
                tickers.filter("timestamp > 0").filter(has_valid_quote())
            ).select(*_QUOTE_SCHEMA),
        ]
    )
    output_cols = [
        *_TRADE_SCHEMA,
        "quote.event_ts as quote_ts",
        "quote.bid",
        "quote.ask",
    ]
    return LiveTable(
        start(stream, enrich_batch, run),
        lambda: trade_log.read().selectExpr(*output_cols),
    )


def _read_nearby_rows(table: Table, df: DataFrame, offset_micros: int) -> DataFrame:
    """Read a superset of the rows between each ``df`` timestamp and that time plus ``offset_micros``, per instrument."""
    endpoints = F.explode(F.array("event_ts", add_micros("event_ts", offset_micros)))
    endpoints_df = df.select(*INSTRUMENT, endpoints.alias("event_ts"))
    time_bucket = interval_index("event_ts", abs(offset_micros))
    buckets_df = endpoints_df.select(*INSTRUMENT, time_bucket.alias("cell")).distinct()
    stored_df = table.read_partitions_of(endpoints_df).withColumn("cell", time_bucket)
    return stored_df.join(buckets_df, [*INSTRUMENT, "cell"], "left_semi").select(
        *table.schema
    )


def _with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    trades, quotes = (
        df.withColumn(COPY_NO_COL, F.col("msg_no")) for df in (trades, quotes)
    )
    return asof_join(trades, INSTRUMENT, "event_ts", within=STALE_AFTER, quote=quotes)
