"""Tests that approximate aggregates stay within their error bounds and that counts, minimums and maximums are exact."""

import pytest

from tapeloom.analytics import distributions
from tapeloom.plans.books import approx_distinct_levels
from tapeloom.plans.quality import approx_latency_percentiles
from tapeloom.plans.research import approx_trade_size_quantiles
from tests.brute_force import percentile_range
from tests.comparison import expected_groups
from tests.rows import collect_tuples


def test_latency_percentiles(spark, data_dir):
    latencies = expected_groups("latencies_by_period", data_dir)
    result = approx_latency_percentiles(spark, data_dir)
    actual = collect_tuples(result, *result.columns)
    assert [row[:3] for row in actual] == [
        (*key, percentile) for key in latencies for percentile in range(101)
    ]
    for exchange, period, percentile, count, latency in actual:
        values = latencies[exchange, period]
        assert count == len(values)
        assert latency in {0: [min(values)], 100: [max(values)]}.get(
            percentile, percentile_range(values, percentile)
        )


def test_latency_percentiles_are_accurate_after_sketch_compaction_and_merge(spark):
    num_rows = 500_000
    levels = spark.range(num_rows).selectExpr(
        "'alder' as exchange",
        "timestamp_seconds(id) as receipt_ts",
        f"timestamp_millis(id * 1000 - id * 7919 % {num_rows}) as event_ts",
    )
    overall = distributions.compute_latency_percentiles(levels).filter("period = 'all'")
    for percentile, latency in collect_tuples(overall, "percentile", "latency_ms"):
        assert 100 * latency / num_rows == pytest.approx(percentile, abs=0.2)


def test_trade_size_quantiles(spark, data_dir):
    notionals = expected_groups("notionals_by_symbol", data_dir)
    result = approx_trade_size_quantiles(spark, data_dir)
    for symbol, count, *quantiles, max_notional in collect_tuples(
        result, *result.columns
    ):
        values = notionals.pop((symbol,))
        assert (count, max_notional) == (len(values), max(values))
        assert all(
            value in percentile_range(values, percentile)
            for value, percentile in zip(quantiles, (50, 90, 99))
        )
    assert not notionals


def test_distinct_levels(spark, data_dir):
    levels = expected_groups("levels_by_period", data_dir)
    result = approx_distinct_levels(spark, data_dir)
    for *key, count, estimate in collect_tuples(result, *result.columns):
        values = levels.pop(tuple(key))
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
    assert not levels
