"""Test research tables against hand-computed results for small inputs."""

import math

import pytest
from pyspark.sql import functions as F

from tapeloom.analytics import backtest, execution, factors, trades, venues
from tapeloom.models import impact
from tapeloom.schemas import RAW_SCHEMAS, STORED_SCHEMAS
from tests.rows import at, collect_metrics, frame


@pytest.fixture
def table(spark):
    """Return a factory that builds stored-schema DataFrames from (seconds or None, *column values) tuples."""

    def make_df(datatype: str, columns: str, *rows: tuple):
        timestamps = [
            dict.fromkeys(
                ["event_ts", "receipt_ts"], None if row[0] is None else at(row[0])
            )
            for row in rows
        ]
        records = [
            ts_fields | dict(zip(columns.split(), row[1:]))
            for ts_fields, row in zip(timestamps, rows)
        ]
        return frame(spark, STORED_SCHEMAS[datatype], records).withColumn(
            "venue", F.col("exchange")
        )

    return make_df


def test_trades_outside_spread_are_counted_only_against_fresh_books(table):
    trades_df = table(
        "trades",
        "price amount",
        (-1, 1, 1),
        (0, 100, 1),
        (1, 125, 1),
        (4.999999, 40, 1),
        (5, 1, 1),
        (2, 1, 0),
    )
    books_df = table("factors", "best_bid best_ask", (0, 80, 100), (1, 130, 120))
    assert collect_metrics(
        execution.count_trades_outside_spread(trades_df, books_df)
    ) == [(5, 3, 1, 1, 5000)]


def test_as_of_join_uses_latest_complete_factors_and_breaks_ties_by_greatest_values(
    table,
):
    factors_df = table(
        "factors",
        "mid_price spread imbalance_5",
        (0, 10, 1, 0.5),
        (0, 10, 2, 0.25),
        (1, 99, None, 0),
    )
    joined_df = execution.join_factors_as_of(
        table("trades", "price", (None, 1), (0, 2), (4.999999, 3), (5, 4)), factors_df
    )
    expected = [(1, None, None), (2, at(0), 0.25), (3, at(0), 0.25), (4, None, None)]
    assert (
        collect_metrics(joined_df.select("price", "factor_ts", "imbalance_5"))
        == expected
    )


def test_markouts_are_signed_by_side_and_weighted_by_amount(table):
    trades_df = table(
        "trades",
        "side price amount",
        (0, "BUY", 101, 3),
        (0, "sell", 98, 1),
        (0, "unknown", 1, 1),
        (5, "buy", 1, 1),
    )
    mids_df = table("factors", "mid_price", (0, 100), (5, 102))
    assert collect_metrics(execution.compute_markouts(trades_df, mids_df)) == [
        (2, (3 * 200 + 400) / 4, (3 * 400 - 400) / 4)
    ]


def test_quotes_from_other_venues_expire_at_five_seconds_and_lose_ties(spark):
    quotes = [
        ("ALDER", 0, 10, 12),
        ("birch", 4.999, 10, 13),
        ("cedar", 5, 99, 1),
        ("birch", 5, 9, 13),
    ]
    rows = [
        {
            "exchange": exchange,
            "receipt_timestamp": at(t).timestamp(),
            "bid": bid,
            "ask": ask,
        }
        for exchange, t, bid, ask in quotes
    ]
    best_quotes_df = venues.compute_best_quotes(
        frame(spark, RAW_SCHEMAS["ticker"], rows)
    ).drop("receipt_ts")
    assert collect_metrics(best_quotes_df) == [
        (1, 10, "alder", 12, "alder"),
        (2, 10, "birch", 12, "alder"),
        (4, 9, "birch", 13, "birch"),
    ]


def test_arbitrage_pairs_simultaneous_books_twice_and_flags_stale_signals(table):
    rows = [
        (0, "alder", 9, 10),
        (0, "birch", 11, 12),
        (1, "birch", 10, 12),
        (5, "birch", 20, 21),
    ]
    assert collect_metrics(
        venues.compute_arbitrage_stats(
            table("factors", "exchange best_bid best_ask", *rows)
        )
    ) == [(4, 2, 1, 1)]


def test_lead_lag_correlation_peaks_at_delay_between_venues(table):
    mids = list(enumerate([1, 2, 2, 1]))
    rows = [
        *((second, "alder", mid) for second, mid in mids),
        *((second + 2.5, "birch", mid) for second, mid in mids),
    ]
    correlations_df = venues.compute_lead_lag_correlation(
        table("factors", "exchange mid_price", *rows)
    )
    assert collect_metrics(correlations_df) == [
        (0, 1, None),
        (1, 2, None),
        (2, 3, pytest.approx(1)),
        (3, 2, None),
        (4, 1, None),
    ]


def test_impact_regression_counts_trades_strictly_before_next_mid(table):
    mids_df = table("factors", "mid_price", (0, 64), (1, 96), (2, 96), (3, 72), (8, 1))
    trades_df = table(
        "trades",
        "side amount",
        (0, "buy", 3),
        (0.999999, "sell", 1),
        (2, "SELL", 1),
        (3, "buy", 50),
    )
    assert collect_metrics(
        impact.fit_impact_regressions(impact.build_impact_samples(trades_df, mids_df))
    ) == [pytest.approx((3, 2500, 0), abs=1e-9)]


def test_consolidated_tape_breaks_ties_by_exchange_and_numbers_duplicates(table):
    rows = [
        (1, "birch", 1, 1),
        (1, "alder", 9, 2),
        (1, "alder", 9, 2),
        (0, "birch", 5, 4),
        (None, "alder", 1, 1),
    ]
    tape_df = trades.build_consolidated_tape(
        table("trades", "exchange price amount", *rows)
    )
    assert collect_metrics(tape_df.select("tape_no", "price", "running_volume")) == [
        (1, 5, 4),
        (2, 9, 6),
        (3, 9, 8),
        (4, 1, 9),
    ]


def test_ohlcv_bar_includes_start_and_orders_simultaneous_trades_by_price(table):
    rows = [
        (0, "buy", 30, 1),
        (0, None, 20, 1),
        (59.999999, "sell", 10, 2),
        (60, "sell", 5, 1),
    ]
    trades_df = table("trades", "side price amount", *rows)
    expected = [
        (60, at(0), 20, 30, 10, 10, 3, 4, 1, 17.5),
        (60, at(60), 5, 5, 5, 5, 1, 1, 0, 5),
    ]
    assert collect_metrics(trades.build_ohlcv_bars(trades_df, widths=[60])) == expected


def test_resampling_forward_fills_for_under_five_seconds(table):
    resampled_df = factors.resample_factors(
        table(
            "factors",
            "mid_price spread imbalance_5",
            (0, 1, 0, 0),
            (6.2, 2, 0, 0),
            (6.5, 3, 0, 0),
        )
    )
    expected = [
        *((at(second), 1) for second in range(5)),
        *((at(second), 3) for second in range(7, 12)),
    ]
    assert collect_metrics(resampled_df.select("grid_ts", "mid_price")) == expected


def test_spread_duration_is_capped_at_five_seconds_and_split_at_minute_boundary(table):
    spreads_df = factors.compute_time_weighted_spread(
        table("factors", "spread", (0, 1), (0, 4), (57, 0), (61, 6))
    )
    assert collect_metrics(spreads_df) == [
        (at(0), 8_000_000, 3_000_000, 2.5),
        (at(60), 6_000_000, 1_000_000, 5),
    ]


def test_return_is_assigned_to_hour_of_its_end_timestamp(table):
    volatility_df = factors.compute_hourly_volatility(
        table(
            "factors", "mid_price", (-1, 1), (0, math.exp(3)), (1, math.exp(-1)), (6, 9)
        )
    )
    assert collect_metrics(volatility_df) == [
        (at(0), 2, pytest.approx(50_000), pytest.approx(40_000))
    ]


def test_max_imbalance_falls_into_last_bucket(table):
    factors_df = table(
        "factors",
        "mid_price imbalance_5",
        (0, 64, 1),
        (1, 96, 0.9),
        (2, 96, -1),
        (3, 48, 0),
        (8, 1, 0),
    )
    assert collect_metrics(factors.compute_returns_by_imbalance(factors_df)) == [
        (0, 1, 0, 1, -5000),
        (9, 2, 1, 0, 2500),
    ]


def test_backtest_fills_at_next_quote_and_expires_stale_orders(table):
    rows = [
        (-3, 0.3, 9, 11),
        (-2, 0, 10, 12),
        (-1, -0.3, 19, 21),
        (4, -0.5, 14, 16),
        (5, 0, 12, 14),
    ]
    daily_results_df = backtest.backtest_imbalance_strategy(
        table("factors", "imbalance_5 best_bid best_ask", *rows)
    )
    assert collect_metrics(daily_results_df) == [
        (at(-1).date(), 1, 1, 8, 1),
        (at(0).date(), 1, -1, -9, 9),
    ]
