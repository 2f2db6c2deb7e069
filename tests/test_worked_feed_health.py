"""Test feed and bus health reports against hand-computed results for small inputs."""

import pytest

from tapeloom.analytics import bus, continuity, latency, quality
from tapeloom.schemas import DELIVERY_SCHEMA, RAW_SCHEMAS, STORED_SCHEMAS
from tests.rows import at, collect_metrics, frame


def timed(event: float | None, receipt: float | None = None, **fields) -> dict:
    seconds_by_column = {"event_ts": event, "receipt_ts": receipt}
    return {
        **{
            column: at(seconds)
            for column, seconds in seconds_by_column.items()
            if seconds is not None
        },
        **fields,
    }


@pytest.fixture
def stored(spark):
    return lambda datatype, *rows: frame(spark, STORED_SCHEMAS[datatype], list(rows))


@pytest.fixture
def delivered(spark):
    def make_deliveries(*rows: tuple):
        columns = ["message_id", "publish_ts", "value"]
        return frame(
            spark,
            DELIVERY_SCHEMA,
            [
                {"topic": "crypto.alder.trades", **dict(zip(columns, row))}
                for row in rows
            ],
        )

    return make_deliveries


def test_publish_delay_percentiles_are_grouped_by_receipt_minute(stored):
    delays = [(0, 0.0019), (1, 0.005), (59.9, 0.2), (59.9, 0.3), (60, -0.0019)]
    trades_df = stored(
        "trades",
        timed(0, 5),
        *(
            timed(None, receipt, ingest_ts=at(receipt + delay))
            for receipt, delay in delays
        ),
    )
    expected = [("trades", at(0), 4, 5, 300, 300), ("trades", at(60), 1, -1, -1, -1)]
    assert (
        collect_metrics(latency.compute_publish_delays({"trades": trades_df}))
        == expected
    )


def test_clock_skew_counts_each_message_once(stored):
    levels_df = stored(
        "l2",
        *[timed(1, 1.03)] * 5,
        timed(2, 1.99),
        timed(3, 3.01),
        timed(4, 4.02),
        timed(600, 600.004),
    )
    assert collect_metrics(latency.compute_skew_and_jitter(levels_df)) == [
        (at(0), 4, 1, 10, 20, None),
        (at(600), 1, 0, 4, 0, -6),
    ]


def test_per_second_load_is_bucketed_by_powers_of_two(stored):
    levels_df = stored(
        "l2", *[timed(0, 0.999999, symbol="OTHER")] * 3, *[timed(0, 1)] * 4
    )
    trades_df = stored(
        "trades", timed(0, 0.01), timed(0, 0.03), timed(1, 1.5), timed(2, 2)
    )
    assert collect_metrics(
        latency.compute_trade_latency_by_load(trades_df, levels_df)
    ) == [(0, 1, 0, 0), (2, 2, 10, 30), (4, 1, 500, 500)]


def test_lateness_is_measured_from_running_max_event_time(spark):
    event_times = [100, 99.9991, 99.999, 99, 0, 40, 101]
    messages_df = frame(
        spark,
        {**RAW_SCHEMAS["trades"], "channel": "string"},
        [{"channel": "book", "timestamp": t} for t in event_times],
    )
    assert collect_metrics(latency.compute_lateness_stats(messages_df)) == [
        ("book", 6, 3, 2, 1, 60_000)
    ]


def test_trade_gaps_count_updates_from_five_seconds_until_just_before_next_trade(
    stored,
):
    levels_df = stored("l2", *map(timed, [4.999999, 5, 5, 8, 10, 16, None]))
    gaps_df = continuity.find_trade_gaps(
        levels_df, stored("trades", timed(0), timed(10))
    )
    assert collect_metrics(gaps_df) == [
        (at(0), at(10), 2, 8000),
        (at(10), None, 1, 6000),
    ]


def test_alignment_timestamps_stay_monotonic_with_late_rows(stored):
    alignment_df = continuity.check_alignment_by_minute(
        stored("l2", timed(50, 50), timed(20, 60)), stored("trades", timed(70, 130))
    )
    assert collect_metrics(alignment_df) == [
        (at(0), at(50), None, None),
        (at(60), at(50), None, None),
        (at(120), at(50), at(70), -20_000),
    ]


def test_outage_requires_five_second_gap_and_counts_recently_active_symbols(stored):
    levels_df = stored(
        "l2",
        timed(0, -5, symbol="A"),
        timed(0, -4.999999, symbol="B"),
        timed(0, 5),
        timed(0, None),
    )
    assert collect_metrics(
        continuity.detect_outages(levels_df, stored("trades", timed(0, 0)))
    ) == [(at(0), at(5), 5000, 2)]


def test_cadence_intervals_are_bucketed_at_zero_one_and_five_seconds(stored):
    factors_df = stored(
        "factors",
        *(
            timed(0, receipt)
            for receipt in [0, 0, 0.999999, 1.999999, 5.999999, 10.999999, None]
        ),
    )
    assert collect_metrics(continuity.compute_cadence_stats(factors_df)) == [
        (6, 1, 1, 2, 1, 2500)
    ]


def test_freshness_reports_future_timestamps_null_timestamps_and_empty_streams(stored):
    rows_by_datatype = {
        "l2": [timed(0), timed(10.0019)],
        "trades": [timed(None)],
        "factors": [],
    }
    tables = {
        datatype: stored(datatype, *rows) for datatype, rows in rows_by_datatype.items()
    }
    expected = [
        ("factors", 0, None, None),
        ("l2", 2, at(10.0019), -1),
        ("trades", 1, None, None),
    ]
    assert collect_metrics(quality.compute_freshness(tables, at(10))) == expected


def test_peak_rate_breaks_ties_by_earliest_second(delivered):
    deliveries_df = delivered(
        (1, at(0), "é"),
        (2, at(0.999), None),
        *[(3, at(1), "abc")] * 3,
        (4, at(1.5), "a"),
    )
    assert collect_metrics(bus.compute_peak_rates(deliveries_df)) == [
        ("crypto.alder.trades", 4, 2, 6, 2, 2, at(0), 4)
    ]


def test_schema_drift_is_case_sensitive_and_treats_null_fields_as_present(delivered):
    # The last JSON payload is intentionally truncated.
    deliveries_df = delivered(
        *[(1, at(0), '{"Price":1}')] * 2,
        (2, at(9), '{"price":null,"Price":1}'),
        (3, at(20), '{"Price":1'),
    )
    drift_df = (
        bus.detect_schema_drift(deliveries_df)
        .filter("lower(field_name) = 'price'")
        .drop("topic")
    )
    assert collect_metrics(drift_df) == [
        ("Price", "unknown", 2, at(0), at(9)),
        ("price", "absent", 1, at(0), at(0)),
    ]


def test_reconciliation_classifies_rows_as_missing_stored_once_or_duplicated(
    delivered, stored, as_if_huge, capsys
):
    payload_template = '{"exchange":"alder","symbol":"BTC-USDT","price":%d}'
    deliveries_df = delivered(
        *(
            (message_id, at(0), payload_template % price)
            for message_id, price in enumerate([1, 1, 2, 3])
        )
    )
    stored_df = stored(
        "trades",
        {"price": 2},
        {"price": 3},
        {"price": 3},
        {"price": 4},
        timed(0, price=1),
    )
    report_df = bus.reconcile_deliveries(
        deliveries_df, lambda *_: stored_df, ["trades"], ["alder"]
    )
    report_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("partial_count(if") < plan.index("LeftSemi, BuildRight")
    assert collect_metrics(report_df) == [("alder_trades", 4, 3, 1, 1, 1)]
