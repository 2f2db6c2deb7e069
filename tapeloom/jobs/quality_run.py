"""Routine data quality job that writes three reports on the stored tables and summarizes them."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame

from tapeloom.analytics.quality import (
    latency_report,
    sequence_gap_report,
    stream_alignment_report,
)
from tapeloom.config import INSTRUMENT, LOOKBACK
from tapeloom.runtime import run_concurrently
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.warehouse import Warehouse


def run_checks(
    tables: Warehouse | Dataset,
    output_dir: str,
    as_of: datetime | None = None,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Write the latency, sequence gap and stream alignment reports to the new directory ``output_dir``.

    Returns their full outer join, one row per instrument, with nulls where a report has no match. The
    metrics are for manual review: an error fails the job, but a poor metric does not.
    """
    report_ts = as_of or datetime.now(timezone.utc)
    levels = tables.history("l2")
    trades = tables.history("trades")
    report_builders = {
        "latency": partial(latency_report, levels, report_ts, lookback),
        "sequence_gaps": partial(sequence_gap_report, levels, report_ts, lookback),
        "stream_alignment": partial(stream_alignment_report, levels, trades),
    }

    def write_report(name: str) -> DataFrame:
        report = report_builders[name]()
        report.write.parquet(f"{output_dir}/{name}")
        return tables.spark.read.schema(report.schema).parquet(f"{output_dir}/{name}")

    reports = run_concurrently(
        tables.spark, [partial(write_report, name) for name in report_builders]
    )
    return reduce(lambda left, right: left.join(right, INSTRUMENT, "full"), reports)
