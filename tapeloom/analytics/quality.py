"""Routine data quality reports on the stored tables.

``as_of`` is the time of the check and defaults to now. A lookback window includes rows strictly
after ``as_of - lookback`` and has no upper bound, since exchange clocks can run ahead.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, LOOKBACK, STALE_AFTER
from tapeloom.functions.market import sequence_step
from tapeloom.functions.times import (
    timestamp_or_now,
    latency_ms,
    millis_between,
    add_micros,
    utc_date,
)
from tapeloom.operators.neighbours import with_neighbours
from tapeloom.runtime import union_all

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def latency_report(
    levels: DataFrame, as_of: datetime | None = None, lookback: int = LOOKBACK
) -> DataFrame:
    """Report the row count, mean latency and approximate p99 latency, sorted by instrument.

    Statistics cover recently received level rows, so large messages carry more weight. Negative
    latencies are kept: they indicate a clock offset, which is harmless while p99 is close to the mean.

    A row can arrive arbitrarily late, so event date partitions cannot be pruned. The scan
    relies on file statistics to skip old files instead.
    """
    cutoff = add_micros(timestamp_or_now(as_of), -lookback)
    return (
        levels.filter(F.col("receipt_ts") > cutoff)
        .withColumn("latency", latency_ms())
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("count"),
            F.avg("latency").alias("avg_latency_ms"),
            F.percentile_approx("latency", 0.99, PERCENTILE_ACCURACY).alias(
                "p99_latency_ms"
            ),
        )
        .orderBy(*INSTRUMENT)
    )


def sequence_gap_report(
    levels: DataFrame,
    as_of: datetime | None = None,
    lookback: int = LOOKBACK,
    max_pause: int = STALE_AFTER,
) -> DataFrame:
    """Report the count and size range of recent ``seq_id`` gaps for each affected instrument.

    A gap is a step greater than 1 between rows less than ``max_pause`` apart. It does not prove
    packet loss, because a message whose levels are all beyond the stored depth also leaves a gap.
    A gap that overflows a bigint is counted, but its size is null.
    """
    cutoff = add_micros(timestamp_or_now(as_of), -lookback)
    recent_levels = _prune_earlier_partitions(levels, cutoff).filter(
        F.col("event_ts") > cutoff
    )
    order_cols = ["event_ts", "seq_id"]
    messages = recent_levels.select(*INSTRUMENT, *order_cols).distinct()
    return (
        with_neighbours(
            messages, INSTRUMENT, order_cols, previous=True, within=max_pause
        )
        .withColumn("step", sequence_step("previous.seq_id", "seq_id"))
        .filter("step > 1")
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("gap_events"),
            F.min("step").try_cast("bigint").alias("min_gap_size"),
            F.max("step").try_cast("bigint").alias("max_gap_size"),
        )
    )


def stream_alignment_report(levels: DataFrame, trades: DataFrame) -> DataFrame:
    """Report each instrument's latest level and trade timestamps; ``lag_ms`` is positive if trades lag.

    Instruments missing from either stream are excluded. Use ``compute_freshness`` to find those.
    """
    latest_level_times = levels.groupBy(*INSTRUMENT).agg(
        F.max("event_ts").alias("max_l2_ts")
    )
    latest_trade_times = trades.groupBy(*INSTRUMENT).agg(
        F.max("event_ts").alias("max_trade_ts")
    )
    joined = latest_level_times.join(latest_trade_times, INSTRUMENT)
    return joined.withColumn("lag_ms", millis_between("max_trade_ts", "max_l2_ts"))


def compute_freshness(
    tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Compute the row count and age of the latest row for each instrument and datatype in ``tables``.

    A datatype with no rows for an instrument is still reported, with a count of 0.
    """
    stream_stats = union_all(
        df.groupBy(*INSTRUMENT).agg(
            F.count("*").alias(f"{datatype}_count"),
            F.max("event_ts").alias(f"{datatype}_ts"),
        )
        for datatype, df in tables.items()
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in stream_stats.columns
        if name not in INSTRUMENT
    ]
    stack_args = ", ".join(
        f"'{name}', coalesce({name}_count, 0), {name}_ts" for name in tables
    )
    return (
        stream_stats.groupBy(*INSTRUMENT)
        .agg(*agg_exprs)
        .selectExpr(
            *INSTRUMENT,
            f"stack({len(tables)}, {stack_args}) as (datatype, row_count, max_event_ts)",
        )
        .withColumn("age_ms", millis_between("max_event_ts", timestamp_or_now(as_of)))
    )


def _prune_earlier_partitions(df: DataFrame, time: Column) -> DataFrame:
    """Prune partitions before the date of ``time``, which Spark does not infer from a timestamp filter."""
    return (
        df.filter(F.col("event_date") >= utc_date(time))
        if "event_date" in df.columns
        else df
    )
