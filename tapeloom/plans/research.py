"""Plans that build backtesting and market research tables from trades, quotes and factors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeloom.analytics import (
    assets,
    backtest,
    distributions,
    execution,
    factors,
    trades,
    venues,
)
from tapeloom.sources.dataset import Dataset


def consolidated_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered, time-ordered trade tape per symbol across all exchanges."""
    return trades.build_consolidated_tape(
        Dataset(spark, data_dir).history("trades", numbered=True)
    )


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars at one-second, one-minute and one-hour resolution."""
    return trades.build_ohlcv_bars(Dataset(spark, data_dir).history("trades"))


def rolling_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-minute trade count, volumes and average price at each trade timestamp."""
    return trades.compute_rolling_trade_flow(Dataset(spark, data_dir).history("trades"))


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten largest aggressive orders per instrument and day."""
    return trades.find_largest_orders(Dataset(spark, data_dir).history("trades"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol."""
    return distributions.estimate_trade_size_quantiles(
        Dataset(spark, data_dir).history("trades")
    )


def implied_asset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each traded asset's daily price in USDT by chaining cross rates."""
    return assets.compute_implied_prices(Dataset(spark, data_dir).history("trades"))


def trades_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the latest book factors as of the trade time."""
    read_history = partial(Dataset(spark, data_dir).history, numbered=True)
    return execution.join_factors_as_of(read_history("trades"), read_history("factors"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute takers' five-second markouts and execution costs relative to the mid price."""
    read_history = partial(Dataset(spark, data_dir).history, numbered=True)
    return execution.compute_markouts(read_history("trades"), read_history("factors"))


def trades_outside_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's trades priced outside the prevailing best bid and ask."""
    read_history = partial(Dataset(spark, data_dir).history, numbered=True)
    return execution.count_trades_outside_spread(
        read_history("trades"), read_history("factors")
    )


def factor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample factors to a one-second grid, forward-filling values until they become stale."""
    return factors.resample_factors(Dataset(spark, data_dir).history("factors"))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average spread per instrument and minute."""
    return factors.compute_time_weighted_spread(
        Dataset(spark, data_dir).history("factors")
    )


def smoothed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of mid price and imbalance with a ten-second half-life."""
    return factors.compute_ewma(Dataset(spark, data_dir).history("factors"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's hourly realized volatility from sampled mid prices."""
    return factors.compute_hourly_volatility(
        Dataset(spark, data_dir).history("factors")
    )


def imbalance_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward mid-price returns by imbalance bucket."""
    return factors.compute_returns_by_imbalance(
        Dataset(spark, data_dir).history("factors")
    )


def imbalance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-unit imbalance strategy and report daily PnL and drawdown net of spread costs."""
    return backtest.backtest_imbalance_strategy(
        Dataset(spark, data_dir).history("factors")
    )


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask across all exchanges after each quote."""
    return venues.compute_best_quotes(Dataset(spark, data_dir).raw("ticker"))


def arbitrage_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often one exchange's bid exceeds the other's ask, for fresh and stale books."""
    return venues.compute_arbitrage_stats(Dataset(spark, data_dir).history("factors"))


def cross_exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate returns across exchanges at several lags to identify which exchange leads."""
    return venues.compute_lead_lag_correlation(
        Dataset(spark, data_dir).history("factors")
    )
