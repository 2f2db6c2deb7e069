"""Tests for data quality reports, using hand-computed results and error bounds for approximate metrics."""

import statistics

import pytest

from tapeloom.analytics import quality
from tapeloom.analytics.baseline import compute_sigma_clipped_baseline
from tapeloom.analytics.sequences import count_sequence_steps
from tapeloom.functions.times import EPOCH
from tapeloom.jobs.quality_run import run_checks
from tapeloom.plans import CHECKED_AT
from tapeloom.plans.quality import clipped_latency_baseline, dq_latency_report
from tapeloom.schemas import RAW_SCHEMAS, STORED_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    assert_same_values,
    expected_groups,
    expected_rows,
)
from tests.rows import at, delta, collect_dicts, frame, collect_tuples


def test_latencies_truncate_toward_zero_and_lookback_bound_is_exclusive(spark):
    rows = [
        {"event_ts": at(9, microseconds=-delay), "receipt_ts": at(9)}
        for delay in (1999, -1999, 200, 15000)
    ]
    l2_df = frame(
        spark, STORED_SCHEMAS["l2"], [*rows, {"event_ts": at(0), "receipt_ts": at(0)}]
    )
    report_df = quality.latency_report(l2_df, as_of=at(hours=1))
    assert collect_tuples(report_df, "count", "avg_latency_ms", "p99_latency_ms") == [
        (4, 3.75, 15)
    ]
    assert quality.latency_report(l2_df).isEmpty()


def test_gap_report_ignores_pauses_nulls_and_backward_steps(spark):
    events = [
        (0, 10),
        (0, 10),
        (1, 11),
        (2, 15),
        (6.999, 17),
        (11.999, 30),
        (12, None),
        (13, 40),
        (14, 5),
    ]
    l2_df = frame(
        spark,
        STORED_SCHEMAS["l2"],
        [{"event_ts": at(time - 1.5), "seq_id": seq_id} for time, seq_id in events],
    )
    report_df = quality.sequence_gap_report(l2_df, as_of=at(60))
    assert collect_tuples(report_df, "gap_events", "min_gap_size", "max_gap_size") == [
        (2, 2, 4)
    ]


def test_sequence_steps_are_classified_at_bigint_limits(spark):
    messages_df = frame(
        spark,
        RAW_SCHEMAS["book"],
        [delta(sequence_number=seq_id) for seq_id in (2**63 - 1, -(2**63), 5, 6)],
    )
    assert collect_tuples(
        count_sequence_steps(messages_df), "backward", "gaps", "in_order"
    ) == [(1, 1, 1)]


def test_alignment_lag_is_signed_and_requires_both_streams(spark):
    l2_df = frame(
        spark,
        STORED_SCHEMAS["l2"],
        [{"symbol": symbol, "event_ts": at(5)} for symbol in "ABC"],
    )
    trades_df = frame(
        spark,
        STORED_SCHEMAS["trades"],
        [{"symbol": "A", "event_ts": at(0)}, {"symbol": "B", "event_ts": at(10)}],
    )
    assert collect_tuples(
        quality.stream_alignment_report(l2_df, trades_df), "symbol", "lag_ms"
    ) == [("A", 5000), ("B", -5000)]


def test_gap_report_prunes_partitions_and_columns(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), ["alder"])
    warehouse.write(
        "l2",
        frame(
            spark,
            STORED_SCHEMAS["l2"],
            [{"event_ts": at(days=day)} for day in range(3)],
        ),
    )
    quality.sequence_gap_report(
        warehouse.history("l2"), as_of=at(days=2, hours=2)
    ).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert (
        ">= 2024-01-03)]" in physical_plan.split("PartitionFilters:")[1].splitlines()[0]
    )
    assert (
        "GreaterThan(event_ts,"
        in physical_plan.split("PushedFilters:")[1].splitlines()[0]
    )
    assert (
        "ReadSchema: struct<exchange:string,symbol:string,seq_id:bigint,event_ts:timestamp>"
        in physical_plan
    )


def test_latency_report_counts_recently_received_rows_regardless_of_event_date(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), ["alder"])
    rows = [{"event_ts": at(days=day), "receipt_ts": at(days=3)} for day in range(4)]
    warehouse.write("l2", frame(spark, STORED_SCHEMAS["l2"], rows))
    assert collect_tuples(
        quality.latency_report(warehouse.history("l2"), at(days=3)), "count"
    ) == [(4,)]


def test_gap_is_counted_when_size_overflows_bigint(spark):
    rows = [
        {"event_ts": at(time), "seq_id": seq_id}
        for time, seq_id in enumerate([-(2**63), 2**63 - 1])
    ]
    report_df = quality.sequence_gap_report(
        frame(spark, STORED_SCHEMAS["l2"], rows), as_of=at(60)
    )
    assert collect_tuples(report_df, "gap_events", "max_gap_size") == [(1, None)]


def test_run_checks_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="alder_l2_book"):
        run_checks(
            Warehouse(spark, str(tmp_path / "mistyped")), str(tmp_path / "reports")
        )


def test_latency_report_is_sorted_and_p99_is_within_error_bounds(spark, data_dir):
    groups = expected_groups("recent_latencies", data_dir)
    for row, (instrument, latencies) in zip(
        collect_dicts(dq_latency_report(spark, data_dir)), groups.items(), strict=True
    ):
        non_null_latencies = [value for value in latencies if value is not None]
        mean = statistics.fmean(non_null_latencies) if non_null_latencies else None
        assert_same_values(
            tuple(row.values())[:-1], (*instrument, len(latencies), mean), 1e-12
        )
        assert row["p99_latency_ms"] in (
            brute_force.percentile_range(non_null_latencies, 99) or [None]
        )


def test_run_checks_writes_three_reports_and_returns_joined_summary(
    spark, data_dir, tmp_path
):
    summary_df = run_checks(Dataset(spark, data_dir), str(tmp_path), CHECKED_AT)
    expected_reports = {
        "latency": dq_latency_report(spark, data_dir).toArrow(),
        "sequence_gaps": expected_rows("dq_sequence_gap_report", data_dir),
        "stream_alignment": expected_rows("dq_stream_alignment_report", data_dir),
    }
    merged = {}
    for name, expected in expected_reports.items():
        written_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(written_df, expected)
        for row in collect_dicts(written_df):
            merged.setdefault(
                (row["exchange"], row["symbol"]), dict.fromkeys(summary_df.columns)
            ).update(row)
    assert collect_dicts(summary_df.orderBy("exchange", "symbol")) == [
        merged[key] for key in sorted(merged)
    ]


def assert_clipped_stats(result_df, data_dir: str) -> None:
    groups = expected_groups("latencies_by_instrument", data_dir)
    for row, (instrument, latencies) in zip(
        collect_tuples(result_df, *result_df.columns), groups.items(), strict=True
    ):
        assert_same_values(
            row,
            (*instrument, *brute_force.compute_clipped_stats(latencies)),
            1e-12,
            1e-9,
        )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, data_dir):
    assert_clipped_stats(clipped_latency_baseline(spark, data_dir), data_dir)


def test_sigma_clipping_preserves_precision_with_dominant_or_rare_epoch_timestamps(
    spark,
):
    def make_rows(symbol: str, event_ts, delays: list[int]) -> list[dict]:
        return [
            {
                "symbol": symbol,
                "event_ts": event_ts,
                "receipt_ts": at(milliseconds=delay),
            }
            for delay in delays
        ]

    delays = [*range(40), 900]
    epoch_offset_ms = int(at(0).timestamp()) * 1000
    rows = [
        *make_rows("A", EPOCH, delays),
        *make_rows("B", at(0), delays),
        *make_rows("B", EPOCH, [0, 0]),
    ]
    result_df = compute_sigma_clipped_baseline(frame(spark, STORED_SCHEMAS["l2"], rows))
    expected_latencies = [
        [epoch_offset_ms + delay for delay in delays],
        [*delays, epoch_offset_ms, epoch_offset_ms],
    ]
    for row, latencies in zip(
        collect_tuples(result_df, *result_df.columns), expected_latencies, strict=True
    ):
        assert_same_values(
            row[2:], brute_force.compute_clipped_stats(latencies), 0, 1e-9
        )
