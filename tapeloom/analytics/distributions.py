"""Distributions over the full history, computed from compact, mergeable summaries.

A ``period`` is a UTC receipt date (yyyy-MM-dd) or ``all``. The ``all`` summary is merged from the
daily summaries, so the input is scanned once. Book messages must have a lower-cased exchange.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.analytics.latency import with_latency
from tapeloom.analytics.quality import PERCENTILE_ACCURACY
from tapeloom.config import INSTRUMENT
from tapeloom.functions.market import is_valid_trade
from tapeloom.functions.times import from_epoch, utc_date
from tapeloom.operators.book_state import explode_entries

# A KLL sketch of this size has a normalized rank error below 0.05% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_latency_percentiles(levels: DataFrame) -> DataFrame:
    """Estimate latency percentiles 0 to 100 per exchange and period. The minimum and maximum are exact."""
    daily_sketches = (
        with_latency(levels)
        .groupBy("exchange", utc_date("receipt_ts").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("latency").alias("low"),
            F.max("latency").alias("high"),
            F.kll_sketch_agg_bigint("latency", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    ranks = ", ".join(f"{percentile / 100}d" for percentile in range(1, 100))
    inner_quantiles = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    return (
        _roll_up_by_period(
            daily_sketches,
            ["exchange"],
            F.sum("row_count").alias("row_count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "exchange",
            "period",
            "row_count",
            f"posexplode(concat(array(low), {inner_quantiles}, array(high))) as (percentile, latency_ms)",
        )
        .select("exchange", "period", "percentile", "row_count", "latency_ms")
    )


def estimate_trade_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of trade notional per symbol."""
    ranks = [percentile / 100 for percentile in percentiles]
    return (
        trades.filter(is_valid_trade())
        .selectExpr("symbol", "price * amount as notional")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            F.percentile_approx("notional", ranks, PERCENTILE_ACCURACY).alias("sizes"),
            F.max("notional").alias("max_notional"),
        )
        .selectExpr(
            "symbol",
            "trades",
            *[
                f"sizes[{i}] as p{percentile}_notional"
                for i, percentile in enumerate(percentiles)
            ],
            "max_notional",
        )
    )


def estimate_distinct_levels(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct price levels per book and period, which bounds the book's state size."""
    day = utc_date(from_epoch("receipt_timestamp")).alias("day")
    daily_sketches = (
        _explode_complete_entries(messages, day)
        .filter("amount > 0")
        .groupBy("symbol", "exchange", "day")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(F.xxhash64("side", "price"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_levels")
    return _roll_up_by_period(
        daily_sketches, INSTRUMENT, F.sum("entries").alias("entries"), estimate
    )


def find_heavy_hitter_levels(messages: DataFrame, k: int = 200) -> DataFrame:
    """Find the price levels that receive at least ``1 / k`` of their instrument's updates.

    There are far fewer levels than updates, so exact counting costs no more than a sketch.
    At most ``k`` levels can qualify, and each task emits only its top ``k`` per instrument.
    """
    counts = (
        _explode_complete_entries(messages.filter("not is_snapshot"))
        .groupBy(*INSTRUMENT, "side", "price")
        .agg(F.count("*").alias("updates"))
    )
    totals = counts.groupBy(*INSTRUMENT).agg(
        F.sum("updates").alias("instrument_updates")
    )
    rank = F.row_number().over(
        Window.partitionBy(*INSTRUMENT).orderBy(F.desc("updates"))
    )
    return (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .join(totals, INSTRUMENT)
        .filter(f"updates * {k} >= instrument_updates")
        .drop("place")
    )


def _explode_complete_entries(messages: DataFrame, *columns: Column) -> DataFrame:
    entries = explode_entries(
        messages, F.col("bids"), F.col("asks"), *INSTRUMENT, *columns
    )
    return entries.filter("price is not null and amount is not null")


def _roll_up_by_period(
    daily_sketches: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    periods = daily_sketches.withColumn(
        "period", F.expr("explode(array(string(day), 'all'))")
    )
    return periods.groupBy(*keys, "period").agg(*agg_exprs)
