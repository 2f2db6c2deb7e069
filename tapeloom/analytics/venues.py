"""Cross-exchange analytics for each symbol.

In stored factor rows, ``venue`` identifies the exchange whose table the row was read from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import EXCHANGES, SECOND, STALE_AFTER
from tapeloom.functions.market import has_valid_quote
from tapeloom.functions.times import floor_to_interval, interval_index, micros_between
from tapeloom.operators.neighbours import IS_OWN_COL, build_overlapping_blocks
from tapeloom.operators.normalize import with_timestamps
from tapeloom.operators.slices import Slices, before, agg_through_current


def compute_best_quotes(
    tickers: DataFrame, exchanges: Sequence[str] = EXCHANGES, max_age: int = STALE_AFTER
) -> DataFrame:
    """Compute a symbol's consolidated best bid and ask, and their exchanges, after each raw quote.

    Every other exchange contributes its latest quote unless it is stale. Ties go to the new quote.
    """
    quote_cols = ["msg_no", "receipt_ts", "exchange", "bid", "ask"]
    quotes = with_timestamps(tickers).filter(
        has_valid_quote() & F.col("exchange").isin(*exchanges)
    )
    quotes = quotes.select("symbol", *quote_cols)
    previous_quotes = {
        f"rival_{index}": before(
            F.max, F.when(F.col("exchange") == exchange, F.struct(*quote_cols))
        )
        for index, exchange in enumerate(exchanges)
    }

    def build_best_quote_expr(side: str, sign: int) -> str:
        candidates = [f"struct({sign} * {side} as merit, true as is_new, exchange)"] + [
            f"if({previous_col}.exchange != exchange"
            f" and unix_micros(receipt_ts) - unix_micros({previous_col}.receipt_ts) < {max_age},"
            f" struct({sign} * {previous_col}.{side} as merit, false as is_new, {previous_col}.exchange), null)"
            for previous_col in previous_quotes
        ]
        return f"greatest({', '.join(candidates)}) as top_{side}"

    id_cols = ["msg_no", "symbol", "receipt_ts"]
    return (
        Slices.balanced(quotes, ["symbol"], ["msg_no"])
        .running(quotes, **previous_quotes)
        .selectExpr(
            *id_cols, build_best_quote_expr("bid", 1), build_best_quote_expr("ask", -1)
        )
        .selectExpr(
            *id_cols,
            "top_bid.merit as best_bid",
            "top_bid.exchange as bid_exchange",
            "-top_ask.merit as best_ask",
            "top_ask.exchange as ask_exchange",
        )
    )


def compute_arbitrage_stats(
    factors: DataFrame, venues: tuple[str, str] = EXCHANGES, max_age: int = STALE_AFTER
) -> DataFrame:
    """Count how often one venue's bid exceeds the other's ask, per symbol.

    Each book is paired with the other venue's latest book. A signal is stale, and most likely a
    false positive, if that book is older by at least ``max_age``.
    """
    books = factors.filter("event_ts is not null and best_bid > 0 and best_ask > 0")
    top_of_book = F.expr("struct(event_ts, best_bid as bid, -best_ask as minus_ask)")
    book_updates = books.groupBy("event_ts", "symbol").agg(
        F.max(F.when(F.col("venue") == venues[0], top_of_book)).alias("new_one"),
        F.max(F.when(F.col("venue") == venues[1], top_of_book)).alias("new_other"),
    )
    return (
        Slices.balanced(books, ["symbol"], ["event_ts"])
        .running(
            book_updates,
            one=agg_through_current(F.max, "new_one"),
            other=agg_through_current(F.max, "new_other"),
        )
        .filter("one is not null and other is not null")
        .select(
            "symbol",
            F.expr(
                "int(new_one is not null) + int(new_other is not null) as new_books"
            ),
            F.expr(
                "greatest(one.bid + other.minus_ask, other.bid + one.minus_ask) as edge"
            ),
            (F.abs(micros_between("one.event_ts", "other.event_ts")) < max_age).alias(
                "is_fresh"
            ),
        )
        .groupBy("symbol")
        .agg(
            F.sum("new_books").alias("pairs"),
            F.expr("sum(if(edge > 0 and is_fresh, new_books, 0)) as fresh_signals"),
            F.expr("sum(if(edge > 0 and not is_fresh, new_books, 0)) as stale_signals"),
            F.expr("max(if(edge > 0 and is_fresh, edge, null)) as max_fresh_edge"),
        )
    )


def compute_lead_lag_correlation(
    factors: DataFrame, venues: tuple[str, str] = EXCHANGES, max_lag: int = 5
) -> DataFrame:
    """Cross-correlate two venues' one-second log returns per symbol, at lags up to ``max_lag``.

    A peak at a positive lag means that the first venue leads. All lags are computed in a single
    range window to avoid shuffling the returns once per lag.
    """
    timestamped_mid = F.struct("event_ts", "mid_price")
    mid_prices = (
        factors.filter("event_ts is not null and mid_price > 0")
        .groupBy(floor_to_interval("event_ts", SECOND).alias("start"), "symbol")
        .agg(
            F.max(F.when(F.col("venue") == venues[0], timestamped_mid))[
                "mid_price"
            ].alias("x"),
            F.max(F.when(F.col("venue") == venues[1], timestamped_mid))[
                "mid_price"
            ].alias("y"),
        )
        .withColumn("second", interval_index("start", SECOND))
    )
    max_lag_us = max_lag * SECOND
    blocks, block_window = build_overlapping_blocks(
        mid_prices, ["symbol"], "start", back=max_lag_us + SECOND, ahead=max_lag_us
    )
    ordered_window = block_window.orderBy("second")
    is_adjacent = F.lag("second").over(ordered_window) == F.col("second") - 1
    returns = blocks.withColumns(
        {
            name: F.when(
                is_adjacent, F.ln(F.col(name) / F.lag(name).over(ordered_window))
            )
            for name in "xy"
        }
    )
    lagged_returns = F.expr("collect_list(if(y is null, null, struct(second, y)))")
    is_defined = "count(*) >= 3 and least(stddev_pop(x), stddev_pop(y)) >= 1e-12"
    correlation = (
        "greatest(-1, least(1, covar_pop(x, y) / stddev_pop(x) / stddev_pop(y)))"
    )
    return (
        returns.withColumn(
            "nearby",
            lagged_returns.over(ordered_window.rangeBetween(-max_lag, max_lag)),
        )
        .filter(f"{IS_OWN_COL} and x is not null")
        .withColumn("other", F.explode("nearby"))
        .selectExpr(
            "symbol", "int(other.second - second) as lag_seconds", "x", "other.y"
        )
        .groupBy("symbol", "lag_seconds")
        .agg(
            F.count("*").alias("pairs"),
            F.expr(f"if({is_defined}, {correlation}, null) as correlation"),
        )
    )
