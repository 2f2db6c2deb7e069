"""Plans that run a live table's streaming query over all available input and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.runtime import new_scratch_dir
from tapeloom.sources.dataset import Dataset
from tapeloom.streaming.catalog import start_live_table


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute trade bars, updating them when late trades arrive."""
    return _run_live_table(spark, data_dir, "trade_bars")


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book latency per instrument over a one-hour window that slides every ten minutes."""
    return _run_live_table(spark, data_dir, "latency_windows")


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each book message that skips sequence numbers."""
    return _run_live_table(spark, data_dir, "gap_alerts")


def stream_alignment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each instrument's trade or book stream is lagging or missing."""
    return _run_live_table(spark, data_dir, "alignment_status")


def stream_trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the latest ticker quote as of the trade time."""
    return _run_live_table(spark, data_dir, "quoted_trades")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed activity per channel and instrument."""
    return _run_live_table(spark, data_dir, "sessions")


def stream_bus_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bus deliveries so that each message appears exactly once."""
    return _run_live_table(spark, data_dir, "distinct_messages")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each instrument."""
    return _run_live_table(spark, data_dir, "latest_quotes")


def _run_live_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return start_live_table(
        name, Dataset(spark, data_dir).streaming(), new_scratch_dir(spark, "store")
    ).result()
