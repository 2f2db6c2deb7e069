"""Feed latency analysis: clock offset, jitter, traffic bursts and out-of-order messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, MINUTE, SECOND
from tapeloom.functions.times import (
    floor_to_interval,
    interval_index,
    latency_ms,
    millis_between,
)
from tapeloom.operators.normalize import with_timestamps
from tapeloom.operators.quantiles import (
    nearest_rank_percentile,
    build_cumulative_histogram,
)
from tapeloom.operators.slices import Slices, before
from tapeloom.runtime import union_all


def with_latency(df: DataFrame) -> DataFrame:
    """Add ``latency`` in whole milliseconds, dropping rows with a null event or receipt timestamp."""
    timestamped_df = df.filter("event_ts is not null and receipt_ts is not null")
    return timestamped_df.withColumn("latency", latency_ms())


def compute_skew_and_jitter(levels: DataFrame) -> DataFrame:
    """Compute the clock offset and jitter of book messages per exchange and minute.

    The offset is the median latency, and the jitter is the p99 latency minus the median.
    Level rows are deduplicated so that each message counts once.
    """
    keys = ["exchange", "minute_start"]
    messages = levels.select(*INSTRUMENT, "seq_id", "event_ts", "receipt_ts").distinct()
    latencies = with_latency(messages).withColumn(
        "minute_start", floor_to_interval("receipt_ts", MINUTE)
    )
    median = nearest_rank_percentile("latency", 50)
    minute_stats = (
        build_cumulative_histogram(latencies, keys, "latency")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("messages"),
            F.expr("sum(if(latency < 0, occurrences, 0)) as negative_messages"),
            median.alias("offset_ms"),
            (nearest_rank_percentile("latency", 99) - median).alias("jitter_ms"),
        )
    )
    previous_offset = F.lag("offset_ms").over(
        Window.partitionBy("exchange").orderBy("minute_start")
    )
    return minute_stats.withColumn(
        "offset_change_ms", F.col("offset_ms") - previous_offset
    )


def compute_trade_latency_by_load(trades: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute trade latency, bucketed by the exchange's level row count in the same second.

    ``load_band`` is that count rounded down to a power of two, or 0 if there are no level rows.
    Latency that rises with load indicates that bursts of book traffic delay trades.
    """
    receipt_second = interval_index("receipt_ts", SECOND).alias("second")
    load_bands = levels.groupBy("exchange", receipt_second).agg(
        F.expr("shiftleft(1L, length(bin(count(*))) - 1) as load_band")
    )
    latency_counts = (
        with_latency(trades)
        .groupBy("exchange", receipt_second, "latency")
        .count()
        .join(load_bands, ["exchange", "second"], "left")
        .fillna({"load_band": 0})
    )
    keys = ["exchange", "load_band"]
    return (
        build_cumulative_histogram(
            latency_counts, keys, "latency", weight="count", all_history=True
        )
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("trades"),
            nearest_rank_percentile("latency", 50).alias("median_latency_ms"),
            nearest_rank_percentile("latency", 99).alias("p99_latency_ms"),
        )
    )


def compute_publish_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the receipt-to-publish delay per exchange, datatype and minute of receipt.

    This is the delay added by the collector itself. If it grows, the collector is falling behind.
    """
    keys = ["exchange", "datatype", "minute_start"]
    delays = union_all(
        df.filter("receipt_ts is not null and ingest_ts is not null").select(
            "exchange",
            F.lit(datatype).alias("datatype"),
            floor_to_interval("receipt_ts", MINUTE).alias("minute_start"),
            millis_between("receipt_ts", "ingest_ts").alias("delay"),
        )
        for datatype, df in tables.items()
    )
    return (
        build_cumulative_histogram(delays, keys, "delay")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("row_count"),
            nearest_rank_percentile("delay", 50).alias("median_delay_ms"),
            nearest_rank_percentile("delay", 99).alias("p99_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def compute_lateness_stats(messages: DataFrame) -> DataFrame:
    """Count out-of-order raw messages and measure their lateness per channel and exchange.

    Lateness is how far a message's event time lags the maximum seen so far for its channel and instrument.
    """
    keys = ["channel", *INSTRUMENT]
    event_times = with_timestamps(messages.filter("timestamp > 0")).select(
        *keys, "msg_no", "event_ts"
    )
    return (
        Slices.balanced(event_times, keys, ["msg_no"])
        .running(event_times, reached=before(F.max, "event_ts"))
        .withColumn("late", F.greatest(millis_between("event_ts", "reached"), F.lit(0)))
        .groupBy("channel", "exchange")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(late >= 1) as late_1ms"),
            F.expr("count_if(late >= 1000) as late_1s"),
            F.expr("count_if(late >= 60000) as late_1m"),
            F.max("late").alias("max_lateness_ms"),
        )
    )
