"""Execution analytics based on as-of joins of trades to the book. Future and stale books are never used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.analytics.factors import STATE_COLUMNS, filter_complete_states
from tapeloom.config import INSTRUMENT, SECOND, STALE_AFTER
from tapeloom.functions.market import is_valid_trade, taker_direction
from tapeloom.functions.times import add_micros
from tapeloom.operators.asof import asof_join
from tapeloom.operators.slices import duplicate_tiebreaker


def join_factors_as_of(
    trades: DataFrame, factors: DataFrame, max_age: int = STALE_AFTER
) -> DataFrame:
    """Join each trade to the latest factors as of its event time, with nulls if they are missing or stale."""
    trade_columns = [*INSTRUMENT, "event_ts", "side", "price", "amount"]
    joined = asof_join(
        trades.select(*trade_columns, duplicate_tiebreaker(trades)),
        INSTRUMENT,
        "event_ts",
        within=max_age,
        book=filter_complete_states(factors),
    )
    factor_columns = [f"book.{name}" for name in STATE_COLUMNS]
    return joined.selectExpr(
        *trade_columns, "book.event_ts as factor_ts", *factor_columns
    )


def compute_markouts(
    trades: DataFrame,
    factors: DataFrame,
    horizon: int = 5 * SECOND,
    max_age: int = STALE_AFTER,
) -> DataFrame:
    """Compute the effective spread paid by takers and their price impact, per instrument.

    Both are volume-weighted and doubled to be comparable with the full spread. The mid after ``horizon``
    is looked up in the same as-of join, from a second source with its timestamps shifted back.
    """
    mids = factors.filter("mid_price > 0").select(
        *INSTRUMENT, "event_ts", "mid_price", duplicate_tiebreaker(factors)
    )
    forward_mids = mids.withColumn("event_ts", add_micros("event_ts", -horizon))
    signed_trades = trades.filter(
        is_valid_trade() & taker_direction().isNotNull()
    ).select(
        *INSTRUMENT,
        "event_ts",
        "price",
        "amount",
        taker_direction().alias("direction"),
        duplicate_tiebreaker(trades),
    )

    def weighted_mean_bps(price_col: str) -> str:
        spread_bps = (
            f"20000 * direction * ({price_col} - book.mid_price) / book.mid_price"
        )
        return f"sum(amount * {spread_bps}) / sum(amount)"

    return (
        asof_join(
            signed_trades,
            INSTRUMENT,
            "event_ts",
            within=max_age,
            book=mids,
            later=forward_mids,
        )
        .filter("book is not null and later is not null")
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("trades"),
            F.expr(f"{weighted_mean_bps('price')} as effective_spread_bps"),
            F.expr(f"{weighted_mean_bps('later.mid_price')} as impact_bps"),
        )
    )


def count_trades_outside_spread(
    trades: DataFrame, factors: DataFrame, max_age: int = STALE_AFTER
) -> DataFrame:
    """Count trades priced above the prevailing best ask or below the best bid, per instrument.

    Large orders account for a few. A high count means the two streams disagree in timing or content,
    and a backtest on them would report spurious profits.
    """
    valid_trades = trades.filter(is_valid_trade()).select(
        *INSTRUMENT, "event_ts", "price", duplicate_tiebreaker(trades)
    )
    books = factors.filter("best_bid > 0 and best_ask >= best_bid").select(
        *INSTRUMENT, "event_ts", "best_bid", "best_ask", duplicate_tiebreaker(factors)
    )
    excess = "greatest(price / book.best_ask - 1, 1 - price / book.best_bid)"
    return (
        asof_join(valid_trades, INSTRUMENT, "event_ts", within=max_age, book=books)
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("trades"),
            F.count("book").alias("compared"),
            F.expr("count_if(price > book.best_ask) as above_ask"),
            F.expr("count_if(price < book.best_bid) as below_bid"),
            F.expr(f"10000 * max(if({excess} > 0, {excess}, null)) as max_excess_bps"),
        )
    )
