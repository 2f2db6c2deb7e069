"""Tests for research tables that cannot be expressed in SQL or are sensitive to numerical precision."""

from collections import defaultdict

import pytest

from tapeloom.analytics import factors, trades
from tapeloom.analytics.assets import compute_implied_prices
from tapeloom.plans.research import imbalance_backtest, implied_asset_prices
from tapeloom.schemas import STORED_SCHEMAS
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    assert_same_values,
    expected_groups,
    expected_rows,
)
from tests.rows import START, at, frame, collect_tuples


def assert_prices(result_df, rates_by_day: dict) -> None:
    expected = sorted(
        (day, asset, *value)
        for day, rates in rates_by_day.items()
        for asset, value in brute_force.compute_asset_prices(rates).items()
    )
    for row, expected_row in zip(
        collect_tuples(result_df, *result_df.columns), expected, strict=True
    ):
        assert_same_values(row, expected_row, 1e-12, 0)


def test_asset_prices_match_brute_force_search(spark, data_dir):
    rates_by_day = defaultdict(dict)
    for (day, symbol), rate in expected_groups("daily_rates", data_dir).items():
        rates_by_day[day][symbol] = rate
    assert_prices(implied_asset_prices(spark, data_dir), rates_by_day)


def test_asset_prices_follow_long_chains_and_skip_invalid_pairs(spark):
    chain_symbols = [
        "A0-USDT",
        *(f"A{i + 1}-A{i}" if i % 3 else f"A{i}-A{i + 1}" for i in range(13)),
    ]
    edge_cases = [
        "USDT-B",
        "B-A0",
        "C-B",
        "C-A0",
        "É-C",
        "C-É",
        "X-Y",
        "X-X",
        "-USDT",
        "A0-USDT-PERP",
        "USDT",
    ]
    rates = {symbol: 1.5 + i for i, symbol in enumerate(chain_symbols + edge_cases)}
    rows = [
        {"symbol": symbol, "price": rate, "amount": 2, "event_ts": START}
        for symbol, rate in rates.items()
    ]
    assert_prices(
        compute_implied_prices(frame(spark, STORED_SCHEMAS["trades"], rows)),
        {START.date(): rates},
    )


def test_rolling_volume_has_no_rounding_error_after_large_trade_leaves_window(spark):
    fills = [(0, "buy", 1e18), (59.999999, "sell", 1e-9), (60, "sell", 1e-9)]
    rows = [
        {"event_ts": at(7 + time), "side": side, "amount": amount, "price": 1}
        for time, side, amount in fills
    ]
    flow_df = trades.compute_rolling_trade_flow(
        frame(spark, STORED_SCHEMAS["trades"], rows)
    )
    assert [
        row[1:]
        for row in collect_tuples(flow_df, "event_ts", "trades", "volume", "buy_volume")
    ] == [
        (1, 1e18, 1e18),
        (2, 1e18, 1e18),
        (2, 2e-9, 0),
    ]


def test_largest_orders_tie_on_equal_decimal_volume_and_do_not_overflow(spark):
    fills = [(1, 0.3), (2, 0.1), (2, 0.2), (3, 0.000000005), (4, 1e40)]
    rows = [
        {"event_ts": at(time), "side": "BUY", "amount": amount, "price": 1}
        for time, amount in fills
    ]
    orders_df = trades.find_largest_orders(frame(spark, STORED_SCHEMAS["trades"], rows))
    assert collect_tuples(orders_df, "place", "event_ts", "volume") == [
        (1, at(4), 1e40),
        (2, at(1), 0.3),
        (3, at(2), 0.3),
        (4, at(3), 1e-8),
    ]


def test_ewma_carries_state_across_many_blocks(spark):
    mid_prices = [(0, 2.0**200), (2000, 1.0)]
    rows = [
        {"event_ts": at(time), "mid_price": mid, "imbalance_5": 0}
        for time, mid in mid_prices
    ]
    smoothed_df = factors.compute_ewma(frame(spark, STORED_SCHEMAS["factors"], rows))
    assert collect_tuples(smoothed_df, "event_ts", "smooth_mid")[-1] == (
        at(2000),
        pytest.approx(2.0),
    )


def test_bar_widths_must_be_multiples_of_smaller_widths(spark):
    with pytest.raises(ValueError, match="multiple"):
        trades.build_ohlcv_bars(
            frame(spark, STORED_SCHEMAS["trades"], [{}]), widths=[60, 90]
        )


def test_backtest_matches_cash_and_position_accounting(spark, data_dir):
    expected = expected_rows("daily_equity_from_cash", data_dir)
    assert_same_rows(imbalance_backtest(spark, data_dir), expected, absolute=1e-6)
