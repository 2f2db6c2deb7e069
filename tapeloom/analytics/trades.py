"""Research tables built from stored trades. Trades have no ID, so rows are never deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, MINUTE, SECOND
from tapeloom.functions.market import amount_for_side, is_valid_trade, taker_direction
from tapeloom.functions.times import floor_to_interval, interval_index, utc_date
from tapeloom.operators.slices import (
    COPY_NO_COL,
    Slices,
    duplicate_tiebreaker,
    agg_through_current,
)


def build_consolidated_tape(trades: DataFrame) -> DataFrame:
    """Number each symbol's trades across all exchanges in time order and add the cumulative volume."""
    order_cols = ["event_ts", "exchange", "price", "amount"]
    valid_trades = trades.filter(is_valid_trade()).select(
        "symbol", *order_cols, duplicate_tiebreaker(trades)
    )
    return (
        Slices.balanced(valid_trades, ["symbol"], [*order_cols, COPY_NO_COL])
        .running(
            valid_trades,
            tape_no=agg_through_current(F.sum, F.lit(1)),
            running_volume=agg_through_current(F.sum, "amount"),
        )
        .select(
            "symbol",
            "tape_no",
            "exchange",
            "event_ts",
            "price",
            "amount",
            "running_volume",
        )
    )


def build_ohlcv_bars(
    trades: DataFrame, widths: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Build OHLCV bars per instrument for each of the ``widths``, given in seconds.

    Trades are aggregated once at the smallest width, and wider bars are rolled up from those bars.
    """
    base_width, *rollup_widths = sorted(set(widths))
    if any(width % base_width for width in rollup_widths):
        raise ValueError("every width must be a multiple of the narrowest")
    trade = F.struct("event_ts", "receipt_ts", "price")
    aggregations = {
        "earliest": (F.min, trade),
        "latest": (F.max, trade),
        "high": (F.max, "price"),
        "low": (F.min, "price"),
        "trades": (F.sum, F.lit(1)),
        "volume": (F.sum, "amount"),
        "buy_volume": (F.sum, amount_for_side("buy")),
        "notional": (F.sum, F.expr("price * amount")),
    }
    keys = [*INSTRUMENT, "width_seconds", "bar_start"]

    def build_bar_keys(width: int, time_col: str) -> list:
        return [
            floor_to_interval(time_col, width * SECOND).alias("bar_start"),
            F.lit(width).alias("width_seconds"),
        ]

    bars = (
        trades.filter(is_valid_trade())
        .groupBy(*build_bar_keys(base_width, "event_ts"), *INSTRUMENT)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ]
        )
    )
    if rollup_widths:
        rollup_keys = F.inline(
            F.array(
                *[
                    F.struct(*build_bar_keys(width, "bar_start"))
                    for width in rollup_widths
                ]
            )
        )
        bars = bars.unionByName(
            bars.select(*INSTRUMENT, rollup_keys, *aggregations)
            .groupBy(*reversed(keys))
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregations.items()
                ]
            )
        )
    return bars.selectExpr(
        *keys,
        "earliest.price as open",
        "high",
        "low",
        "latest.price as close",
        "trades",
        "volume",
        "buy_volume",
        "notional / volume as vwap",
    )


def compute_rolling_trade_flow(trades: DataFrame, length: int = MINUTE) -> DataFrame:
    """Compute trade count, volumes and VWAP over the trailing ``length``, per instrument and trade time.

    A sliding frame would be re-aggregated for every row, and subtracting running totals would lose
    precision on small amounts. Instead, time is bucketed into blocks of ``length``: each window is a
    suffix of one block plus a prefix of the next, and both are plain running sums.
    """
    metrics = {
        "trades": F.lit(1),
        "volume": F.col("amount"),
        "buy_volume": amount_for_side("buy"),
        "sell_volume": amount_for_side("sell"),
        "notional": F.expr("price * amount"),
    }
    exploded_totals = (
        trades.filter(is_valid_trade())
        .groupBy(*INSTRUMENT, "event_ts")
        .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
        .withColumn("blocks_ago", F.expr("explode(array(0, 1))"))
        .withColumn("block", interval_index("event_ts", length) + F.col("blocks_ago"))
        .withColumn("phase", F.expr(f"pmod(unix_micros(event_ts), {length})"))
    )
    block_window = Window.partitionBy("block", *INSTRUMENT).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy(F.asc("phase"), F.desc("blocks_ago"))
    suffix_window = block_window.orderBy(F.desc("phase"), F.asc("blocks_ago"))
    rolling_totals = {
        name: F.expr(f"sum(if(blocks_ago = 0, {name}, 0))").over(prefix_window)
        + F.expr(f"sum(if(blocks_ago = 1, {name}, 0))").over(suffix_window)
        for name in metrics
    }
    return (
        exploded_totals.withColumns(rolling_totals)
        .filter("blocks_ago = 0")
        .selectExpr(*INSTRUMENT, "event_ts", *metrics, "notional / volume as vwap")
        .drop("notional")
    )


def find_largest_orders(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest aggressive orders per instrument and day.

    Fills with the same timestamp and side form one order. Amounts are summed as decimals with eight
    places so that equal orders tie exactly; volumes too large for that fall back to a floating-point sum.
    """
    decimal_amount = "try_cast(amount as decimal(38, 8))"
    orders = (
        trades.filter(is_valid_trade() & taker_direction().isNotNull())
        .groupBy(*INSTRUMENT, "event_ts", F.lower("side").alias("side"))
        .agg(
            F.count("*").alias("fills"),
            F.expr(f"try_sum({decimal_amount}) as exact_volume"),
            F.sum("amount").alias("float_volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .withColumn(
            "volume",
            F.expr("if(float_volume < 1e29, double(exact_volume), float_volume)"),
        )
        .withColumn("event_date", utc_date("event_ts"))
    )
    # Spark pushes the rank limit down, so each task keeps only its top rows per day before the shuffle.
    rank_window = Window.partitionBy(*INSTRUMENT, "event_date").orderBy(
        F.desc("volume"), F.desc("exact_volume"), "event_ts", "side"
    )
    detail_cols = ["event_ts", "side", "fills", "volume", "low_price", "high_price"]
    return (
        orders.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*INSTRUMENT, "event_date", "place", *detail_cols)
    )
