"""Gap detection in the stored history: stalled streams, outages and missed factor samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import FACTOR_INTERVAL, INSTRUMENT, MINUTE, STALE_AFTER
from tapeloom.functions.times import (
    floor_to_interval,
    interval_index,
    micros_between,
    millis_between,
)
from tapeloom.operators.neighbours import with_neighbours
from tapeloom.operators.slices import Slices, agg_following, before
from tapeloom.runtime import materialize


def find_trade_gaps(
    levels: DataFrame, trades: DataFrame, tolerance: int = STALE_AFTER
) -> DataFrame:
    """Find gaps between an instrument's trades during which its book kept updating.

    An update is stale if it occurs ``tolerance`` or more after the last trade. The gap after an
    instrument's final trade has a null ``silent_until``.
    """
    events = _union_events(levels, trades).filter("event_ts is not null")
    event_times = events.groupBy(*INSTRUMENT, "event_ts").agg(
        F.max("is_trade").alias("is_trade")
    )
    last_trade = before(F.max, F.expr("if(is_trade, event_ts, null)"))
    last_update = F.expr("max(if(is_trade, null, event_ts))")
    return (
        Slices.balanced(events, INSTRUMENT, ["event_ts"])
        .running(event_times, silent_from=last_trade)
        .filter(micros_between("silent_from", "event_ts") >= tolerance)
        .groupBy(*INSTRUMENT, "silent_from")
        .agg(
            F.expr("max(if(is_trade, event_ts, null)) as silent_until"),
            F.expr("count_if(not is_trade) as stale_updates"),
            millis_between("silent_from", last_update).alias("max_lag_ms"),
        )
        .filter("stale_updates > 0")
    )


def check_alignment_by_minute(levels: DataFrame, trades: DataFrame) -> DataFrame:
    """Evaluate the book/trade alignment check as of the end of each minute in which rows arrived."""
    minute_stats = (
        _union_events(levels, trades)
        .filter("event_ts is not null and receipt_ts is not null")
        .groupBy(
            *INSTRUMENT, floor_to_interval("receipt_ts", MINUTE).alias("minute_start")
        )
        .agg(
            F.expr("max(if(is_trade, null, event_ts)) as max_l2_ts"),
            F.expr("max(if(is_trade, event_ts, null)) as max_trade_ts"),
        )
    )
    # There is one row per instrument and minute regardless of volume, so a plain window is sufficient.
    running_window = Window.partitionBy(*INSTRUMENT).orderBy("minute_start")
    high_watermarks = {
        name: F.max(name).over(running_window) for name in ("max_l2_ts", "max_trade_ts")
    }
    lag = millis_between("max_trade_ts", "max_l2_ts")
    return minute_stats.withColumns(high_watermarks).withColumn("lag_ms", lag)


def detect_outages(
    levels: DataFrame, trades: DataFrame, min_gap: int = STALE_AFTER
) -> DataFrame:
    """Find periods of at least ``min_gap`` in which no data was received from an exchange.

    ``symbols_before`` counts the symbols active within ``min_gap`` before the outage. Receipt times are
    bucketed by ``min_gap``. No outage fits inside a bucket, so only its first and last timestamps are needed.
    """
    symbol_buckets = materialize(
        _union_events(levels, trades)
        .filter("receipt_ts is not null")
        .groupBy(*INSTRUMENT, interval_index("receipt_ts", min_gap).alias("cell"))
        .agg(
            F.min("receipt_ts").alias("first_ts"), F.max("receipt_ts").alias("last_ts")
        )
    )
    exchange_buckets = symbol_buckets.groupBy("exchange", "cell").agg(
        F.min("first_ts").alias("resumed"), F.max("last_ts").alias("silent_from")
    )
    outages = (
        Slices.balanced(exchange_buckets, ["exchange"], ["cell"])
        .running(exchange_buckets, silent_until=agg_following(F.min, "resumed"))
        .filter(micros_between("silent_from", "silent_until") >= min_gap)
    )
    return (
        outages.withColumn("cell", F.expr("explode(array(cell - 1, cell))"))
        .hint("shuffle_hash")
        .join(symbol_buckets, ["exchange", "cell"])
        .filter(micros_between("last_ts", "silent_from") < min_gap)
        .groupBy("exchange", "silent_from", "silent_until")
        .agg(
            millis_between("silent_from", "silent_until").alias("duration_ms"),
            F.count_distinct("symbol").alias("symbols_before"),
        )
    )


def compute_cadence_stats(
    factors: DataFrame, interval: int = FACTOR_INTERVAL, min_gap: int = STALE_AFTER
) -> DataFrame:
    """Compare the inter-arrival times of each instrument's factor rows with the sampling interval.

    Every row after the first counts as a duplicate timestamp, early, on time, or following a gap.
    """
    timestamp_counts = (
        factors.filter("receipt_ts is not null")
        .groupBy(*INSTRUMENT, "receipt_ts")
        .count()
    )
    return (
        with_neighbours(
            timestamp_counts, INSTRUMENT, ["receipt_ts"], previous=True, within=min_gap
        )
        .withColumn("waited", micros_between("previous.receipt_ts", "receipt_ts"))
        .groupBy(*INSTRUMENT)
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count - 1) as repeats"),
            F.expr(f"count_if(waited < {interval}) as too_soon"),
            F.expr(f"count_if(waited >= {interval}) as on_time"),
            F.expr("count_if(waited is null) - 1 as pauses"),
            F.expr(
                f"avg(if(waited >= {interval}, waited, null)) / 1000 as mean_interval_ms"
            ),
        )
    )


def _union_events(levels: DataFrame, trades: DataFrame) -> DataFrame:
    columns = [*INSTRUMENT, "event_ts", "receipt_ts"]
    return levels.select(*columns, F.lit(False).alias("is_trade")).union(
        trades.select(*columns, F.lit(True))
    )
