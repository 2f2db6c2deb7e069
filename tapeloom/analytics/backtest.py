"""Backtests of trading strategies on the stored factors, replayed in receipt order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.times import micros_between, utc_date
from tapeloom.operators.slices import Slices, before, previous_row, agg_through_current
from tapeloom.runtime import materialize


def backtest_imbalance_strategy(
    factors: DataFrame, threshold: float = 0.3, max_wait: int = STALE_AFTER
) -> DataFrame:
    """Backtest holding one unit in the direction of a strong imbalance, reporting per instrument and day.

    An absolute imbalance of at least ``threshold`` is a signal. The order fills at the next row's bid or ask,
    unless that row arrives ``max_wait`` or more later. Equity is marked to the mid, and drawdown is measured from
    the running equity peak, which starts at 0. Timestamp ties keep the greatest (imbalance, bid, ask).
    """
    valid_factors = factors.dropna(subset=["receipt_ts", "imbalance_5"]).filter(
        "0 < best_bid and best_bid <= best_ask"
    )
    slices = Slices.balanced(valid_factors, INSTRUMENT, ["receipt_ts"])
    quotes = (
        valid_factors.groupBy(*INSTRUMENT, "receipt_ts")
        .agg(
            F.expr("max(struct(imbalance_5, best_bid as bid, best_ask as ask)) as top")
        )
        .selectExpr(
            "*",
            "top.imbalance_5",
            "top.bid / 2 + top.ask / 2 as mid",
            "(top.ask - top.bid) / 2 as toll",
        )
    )
    is_signal_fresh = micros_between("previous.receipt_ts", "receipt_ts") < max_wait
    is_filled = is_signal_fresh & (F.abs("previous.imbalance_5") >= threshold)
    fill = F.when(
        is_filled,
        F.expr("struct(receipt_ts, if(previous.imbalance_5 < 0, -1, 1) as position)"),
    )
    positions = slices.running_in_steps(
        quotes,
        {"previous": previous_row("receipt_ts", "imbalance_5", "mid")},
        {"was": before(F.max, fill), "now": agg_through_current(F.max, fill)},
    ).withColumns(
        {name: F.coalesce(f"{name}.position", F.lit(0)) for name in ("was", "now")}
    )

    # Summing incremental PnL loses less precision than netting cash against the position's value.
    pnl_expr = "coalesce(was * (mid - previous.mid), 0) - abs(now - was) * toll as gain"
    pnl = positions.selectExpr(*INSTRUMENT, "receipt_ts", "was", "now", pnl_expr)
    equity_curve = slices.running_in_steps(
        materialize(pnl) if slices.cuts else pnl,
        {"equity": agg_through_current(F.sum, "gain")},
        {"peak": agg_through_current(F.max, F.greatest("equity", F.lit(0.0)))},
    )
    return equity_curve.groupBy(
        *INSTRUMENT, utc_date("receipt_ts").alias("trade_date")
    ).agg(
        F.expr("count_if(now != was) as fills"),
        F.max_by("now", "receipt_ts").alias("closing_position"),
        F.sum("gain").alias("pnl"),
        F.expr("max(peak - equity) as max_drawdown"),
    )
