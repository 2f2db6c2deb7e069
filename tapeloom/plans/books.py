"""Plans for rebuilding and analyzing order books from raw book messages."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.analytics import (
    books,
    checksums,
    distributions,
    levels,
    liquidity,
    sequences,
)
from tapeloom.config import BOOK_DEPTH, INSTRUMENT, Subscription
from tapeloom.operators import normalize
from tapeloom.operators.book_replay import replay
from tapeloom.plans import BOOKS_AS_OF
from tapeloom.sources.dataset import Dataset


def l2_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot into ranked rows for the top 30 levels per side."""
    return normalize.to_snapshot_rows(Dataset(spark, data_dir).raw("book"))


def l2_delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delta into level rows with no depth limit, producing the full change log."""
    return normalize.to_delta_rows(Dataset(spark, data_dir).raw("book"))


def book_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 levels per side after each message."""
    return replay(_read_book_messages(spark, data_dir), top=BOOK_DEPTH)


def book_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best bid and ask, mid price, spread, top-five volumes and imbalance after each message."""
    factors_df = normalize.compute_book_factors(
        normalize.replay_for_datatypes(
            _read_book_messages(spark, data_dir), ["factors"]
        )
    )
    price_cols = ["best_bid", "best_ask", "mid_price", "spread"]
    volume_cols = ["bid_volume_5", "ask_volume_5", "imbalance_5"]
    return factors_df.select(
        "msg_no", *INSTRUMENT, *price_cols, *volume_cols, "event_ts"
    )


def books_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each instrument's full order book as of ``BOOKS_AS_OF``."""
    return levels.rebuild_books_as_of(_read_book_messages(spark, data_dir), BOOKS_AS_OF)


def book_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each price level's history of amounts, with the message range in which each was valid."""
    return levels.build_level_history(_read_book_messages(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each incrementally maintained book and the next snapshot."""
    return levels.compute_snapshot_drift(_read_book_messages(spark, data_dir))


def deep_filter_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each instrument's book traffic the depth filter removes."""
    return books.compute_depth_filter_savings(_read_book_messages(spark, data_dir))


def filtered_book_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a book rebuilt from stored level rows differs from the unfiltered book."""
    return books.compute_depth_filter_fidelity(
        normalize.filter_subscribed(
            _read_book_messages(spark, data_dir), Subscription()
        )
    )


def market_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slippage for three market order sizes, and how often book depth was insufficient."""
    return liquidity.estimate_slippage(_read_book_messages(spark, data_dir))


def book_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average amount and distance from the mid price per instrument and level."""
    return books.compute_depth_profile(_read_book_messages(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-of-book order flow imbalance per instrument and minute."""
    return books.compute_order_flow(_read_book_messages(spark, data_dir))


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a book was locked or crossed."""
    return books.find_crossed_book_episodes(_read_book_messages(spark, data_dir))


def ticker_book_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instrument's ticker quotes with its rebuilt book."""
    tickers_df = normalize.lowercase_exchange(Dataset(spark, data_dir).raw("ticker"))
    return books.compare_tickers_to_books(
        _read_book_messages(spark, data_dir), tickers_df
    )


def book_checksum_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rebuilt book against the checksum sent by the exchange."""
    return checksums.audit_checksums(_read_book_messages(spark, data_dir))


def sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, duplicate, out-of-order, reset and missing sequence numbers per instrument."""
    return sequences.count_sequence_steps(_read_book_messages(spark, data_dir))


def gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute gaps in the stored sequence numbers to the depth filter or to message loss."""
    return sequences.classify_sequence_gaps(
        normalize.filter_subscribed(
            _read_book_messages(spark, data_dir), Subscription()
        )
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct price levels in each book, per day and overall."""
    return distributions.estimate_distinct_levels(_read_book_messages(spark, data_dir))


def approx_busiest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter levels that account for at least 0.5% of their instrument's updates."""
    return distributions.find_heavy_hitter_levels(_read_book_messages(spark, data_dir))


def _read_book_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.lowercase_exchange(Dataset(spark, data_dir).raw("book"))
