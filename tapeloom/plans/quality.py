"""Plans for data quality checks on the feed, the message bus and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.analytics import (
    baseline,
    bus,
    continuity,
    distributions,
    latency,
    quality,
)
from tapeloom.jobs.quality_run import run_checks
from tapeloom.plans import CHECKED_AT, EXPORTED_DATATYPES
from tapeloom.runtime import new_scratch_dir, ensure_parallelism
from tapeloom.sources.dataset import Dataset


def dq_checks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latency, gap and alignment reports and return a combined summary per instrument."""
    return run_checks(
        Dataset(spark, data_dir), new_scratch_dir(spark, "checks"), CHECKED_AT
    )


def dq_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean and 99th percentile of each instrument's latency over the last hour."""
    return quality.latency_report(Dataset(spark, data_dir).history("l2"), CHECKED_AT)


def dq_sequence_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instrument's sequence number gaps over the last hour."""
    return quality.sequence_gap_report(
        Dataset(spark, data_dir).history("l2"), CHECKED_AT
    )


def dq_stream_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each instrument's trade stream lags its book stream."""
    dataset = Dataset(spark, data_dir)
    return quality.stream_alignment_report(
        dataset.history("l2"), dataset.history("trades")
    )


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each instrument's latest L2, trade and factor row."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_freshness(
        {datatype: dataset.history(datatype) for datatype in EXPORTED_DATATYPES},
        CHECKED_AT,
    )


def clock_skew_and_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clock skew and network jitter per exchange and minute."""
    return latency.compute_skew_and_jitter(Dataset(spark, data_dir).history("l2"))


def burst_trade_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade latency grouped by the book update load in the same second."""
    dataset = Dataset(spark, data_dir)
    return latency.compute_trade_latency_by_load(
        dataset.history("trades"), dataset.history("l2")
    )


def publish_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collector's delay between receiving and publishing rows, per minute."""
    dataset = Dataset(spark, data_dir)
    return latency.compute_publish_delays(
        {datatype: dataset.history(datatype) for datatype in EXPORTED_DATATYPES}
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order raw messages."""
    return latency.compute_lateness_stats(Dataset(spark, data_dir).messages())


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's baseline latency, sigma clipping until no outliers remain."""
    return baseline.compute_sigma_clipped_baseline(
        Dataset(spark, data_dir).history("l2")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each exchange, per day and overall."""
    return distributions.compute_latency_percentiles(
        Dataset(spark, data_dir).history("l2")
    )


def frozen_trade_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an instrument's trade stream stalled while its book kept updating."""
    dataset = Dataset(spark, data_dir)
    return continuity.find_trade_gaps(dataset.history("l2"), dataset.history("trades"))


def alignment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check book and trade stream alignment as of the end of each historical minute."""
    dataset = Dataset(spark, data_dir)
    return continuity.check_alignment_by_minute(
        dataset.history("l2"), dataset.history("trades")
    )


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which no data was received from an exchange."""
    dataset = Dataset(spark, data_dir)
    return continuity.detect_outages(dataset.history("l2"), dataset.history("trades"))


def factor_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each instrument's stored factor rows against the expected one-second cadence."""
    return continuity.compute_cadence_stats(Dataset(spark, data_dir).history("factors"))


def bus_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row on the bus was loaded into its table exactly once."""
    dataset = Dataset(spark, data_dir)
    return bus.reconcile_deliveries(
        ensure_parallelism(dataset.deliveries()), dataset.stored, EXPORTED_DATATYPES
    )


def bus_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields dropped by the table load and columns omitted by publishers."""
    return bus.detect_schema_drift(
        ensure_parallelism(Dataset(spark, data_dir).deliveries())
    )


def topic_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, redeliveries and peak per-second throughput for each topic."""
    return bus.compute_peak_rates(Dataset(spark, data_dir).deliveries())
