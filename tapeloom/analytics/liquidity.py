"""Execution cost estimates from rebuilt order books. Input messages have lowercase exchange names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT
from tapeloom.operators.book_replay import replay

# An order counts as filled if at most this fraction of its notional remains.
FILL_TOLERANCE = 1e-9


def estimate_slippage(
    messages: DataFrame, notionals: Sequence[int] = (1_000, 10_000, 100_000)
) -> DataFrame:
    """Estimate market order slippage from the mid price per instrument, side and notional in the quote asset.

    Each book with 0 < best bid < best ask counts once. Fills are simulated at full depth during the
    replay, so it emits two values per order instead of every level that the order consumes.
    """
    orders = (
        replay(messages, top=1, notionals=notionals)
        .filter("0 < get(bids, 0).price and get(bids, 0).price < get(asks, 0).price")
        .withColumn("mid", F.expr("get(bids, 0).price / 2 + get(asks, 0).price / 2"))
        .selectExpr(
            *INSTRUMENT,
            "mid",
            "stack(2, 'buy', asks_fills, 'sell', bids_fills) as (side, fills)",
        )
        .selectExpr(*INSTRUMENT, "side", "mid", "posexplode(fills) as (place, fill)")
        .withColumn(
            "notional",
            F.get(F.lit(list(notionals)).cast("array<bigint>"), F.col("place")),
        )
        .select(*INSTRUMENT, "side", "notional", "mid", "fill.*")
    )
    cost_bps = f"if(unspent <= {FILL_TOLERANCE} * notional, 10000 * abs((notional - unspent) / amount - mid) / mid, null)"
    return (
        orders.withColumn("cost", F.expr(cost_bps))
        .groupBy(*INSTRUMENT, "side", "notional")
        .agg(
            F.count("*").alias("books"),
            F.count("cost").alias("filled"),
            F.avg("cost").alias("mean_cost_bps"),
            F.max("cost").alias("max_cost_bps"),
        )
    )
