"""Price impact: per-instrument linear regression of mid-price moves on net order flow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.market import taker_direction
from tapeloom.functions.times import micros_between
from tapeloom.operators.neighbours import (
    BLOCK_COL,
    IS_OWN_COL,
    build_overlapping_blocks,
)
from tapeloom.runtime import union_all


def build_impact_samples(
    trades: DataFrame, factors: DataFrame, max_gap: int = STALE_AFTER
) -> DataFrame:
    """Compute the net order flow and price move between consecutive mids less than ``max_gap`` apart.

    ``flow`` is buy volume minus sell volume from the earlier timestamp (inclusive) to the later (exclusive),
    and ``move`` is in basis points. Each trade is assigned to the latest mid at or before it.
    """
    mids = factors.filter("mid_price > 0").select(*INSTRUMENT, "event_ts", "mid_price")
    flows = trades.filter("amount > 0").select(
        *INSTRUMENT, "event_ts", (taker_direction() * F.col("amount")).alias("flow")
    )
    agg_exprs = [F.max("mid_price").alias("mid_price"), F.sum("flow").alias("flow")]
    events = union_all([mids, flows]).groupBy(*INSTRUMENT, "event_ts").agg(*agg_exprs)
    blocks, block_window = build_overlapping_blocks(
        events, INSTRUMENT, "event_ts", ahead=max_gap
    )
    last_mid_ts = F.expr("max(if(mid_price is null, null, event_ts))").over(
        block_window.orderBy("event_ts")
    )
    return (
        blocks.withColumn("since", last_mid_ts)
        .groupBy(*INSTRUMENT, BLOCK_COL, "since")
        .agg(*agg_exprs, F.max(IS_OWN_COL).alias(IS_OWN_COL))
        .withColumn(
            "next",
            F.lead(F.struct("since", "mid_price")).over(block_window.orderBy("since")),
        )
        .filter(F.col(IS_OWN_COL) & (micros_between("since", "next.since") < max_gap))
        .selectExpr(
            *INSTRUMENT,
            "coalesce(flow, 0) as flow",
            "10000 * (next.mid_price / mid_price - 1) as move",
        )
    )


def fit_impact_regressions(samples: DataFrame) -> DataFrame:
    """Fit OLS of move on flow per instrument; coefficients are null with too few samples or constant flow."""
    can_fit = "count(*) >= 3 and max(flow) - min(flow) >= 1e-9"
    return samples.groupBy(*INSTRUMENT).agg(
        F.count("*").alias("samples"),
        F.expr(f"if({can_fit}, regr_slope(move, flow), null) as slope"),
        F.expr(f"if({can_fit}, regr_intercept(move, flow), null) as intercept"),
    )
