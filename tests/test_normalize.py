"""Tests for normalizing raw messages into rows and rejecting invalid ones with a reason."""

import random
from datetime import datetime, timezone

import pytest

from tapeloom.config import Subscription
from tapeloom.functions.times import EPOCH, from_epoch
from tapeloom.jobs.landing import quarantine_rejects
from tapeloom.operators import normalize
from tapeloom.operators.screening import (
    RejectedMessageError,
    filter_accepted,
    validate_messages,
)
from tapeloom.schemas import RAW_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tests.comparison import assert_same_rows
from tests.rows import START, at, delta, frame, snapshot, collect_tuples


def test_epoch_seconds_round_to_nearest_microsecond(spark):
    rng = random.Random(1)
    rounding_cases = [START.timestamp() + i / 128 for i in range(8)]
    epoch_seconds = sorted(
        [
            -1.5,
            0.0,
            0.9999996,
            *rounding_cases,
            *(rng.uniform(1.7e9, 1.8e9) for _ in range(2000)),
        ]
    )
    df = frame(
        spark,
        {"timestamp": "double"},
        [{"timestamp": value} for value in epoch_seconds],
    )
    converted = collect_tuples(df.select(from_epoch("timestamp").alias("time")), "time")
    assert converted == [
        (datetime.fromtimestamp(value, timezone.utc),) for value in epoch_seconds
    ]


def test_only_snapshots_fall_back_to_receipt_time(spark):
    messages_df = frame(
        spark,
        RAW_SCHEMAS["book"],
        [
            make_message(
                [(1, 1)], timestamp=timestamp, receipt_timestamp=at(9).timestamp()
            )
            for make_message in (snapshot, delta)
            for timestamp in (START.timestamp(), 0.0, None)
        ],
    )
    assert collect_tuples(
        normalize.to_snapshot_rows(messages_df), "msg_no", "event_ts"
    ) == [(1, START), (2, at(9)), (3, at(9))]
    assert collect_tuples(
        normalize.to_delta_rows(messages_df), "msg_no", "event_ts"
    ) == [(4, START), (5, EPOCH), (6, None)]


def test_missing_last_price_falls_back_to_raw_payload(spark):
    cases = [
        (5.0, '{"last":"7"}', 5.0),
        (5.0, '{"last":"n/a"}', 5.0),
        (0.0, '{"last":"7"}', 7.0),
        (None, '{"last":"0"}', 0.0),
        (0.0, None, None),
        (None, "{}", None),
        (None, '{"day":{"last":3},"Last":4}', None),
    ]
    tickers_df = frame(
        spark,
        RAW_SCHEMAS["ticker"],
        [{"last": last, "raw": raw} for last, raw, _ in cases],
    )
    normalized_df = normalize.ticker_rows(
        filter_accepted(validate_messages(tickers_df, "ticker"))
    )
    assert [last for _, last in collect_tuples(normalized_df, "msg_no", "last")] == [
        last for _, _, last in cases
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (delta(exchange="alder ", timestamp=None), "unknown_exchange"),
        (delta(timestamp=None), "no_snapshot"),
        (snapshot(exchange="ALDER", timestamp=None), None),
        (delta(timestamp=None), "missing_timestamp"),
        (delta(timestamp=0.0), None),
        (delta(symbol="btc-usdt"), "no_snapshot"),
    ]
    validated_df = validate_messages(
        frame(spark, RAW_SCHEMAS["book"], [message for message, _ in cases]), "book"
    )
    assert [
        reason for _, reason in collect_tuples(validated_df, "msg_no", "reason")
    ] == [reason for _, reason in cases]


def test_quarantine_is_idempotent_and_preserves_raw_messages(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine_rejects(dataset, quarantine)
    for channel in RAW_SCHEMAS:
        quarantined_df = quarantine.messages(channel).read().drop("reason")
        assert_same_rows(
            quarantined_df,
            dataset.raw(channel).join(quarantined_df, "msg_no", "left_semi"),
        )


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_messages_round_trip_through_other_file_formats(
    spark, awkward_dir, tmp_path, file_format
):
    messages_df = Dataset(spark, awkward_dir).raw("book")
    messages_df.write.save(
        str(tmp_path / f"raw_book.{file_format}"), format=file_format
    )
    assert_same_rows(
        Dataset(spark, str(tmp_path), file_format=file_format).raw("book"), messages_df
    )


def test_strict_mode_raises_only_on_rejected_message(spark, tmp_path):
    def run_strict(name: str, price: float | None) -> None:
        trades_df = frame(
            spark, RAW_SCHEMAS["trades"], [{"price": price, "amount": 1.0}]
        )
        trades_df.write.parquet(str(tmp_path / name / "raw_trades.parquet"))
        dataset = Dataset(spark, str(tmp_path / name))
        quarantine = Quarantine(spark, str(tmp_path))
        quarantine_rejects(dataset, quarantine, ["trades"], strict=True)

    run_strict("sound", 1.0)
    with pytest.raises(RejectedMessageError, match="trades message 1: missing_value"):
        run_strict("faulty", None)


def test_subscription_rejects_unknown_channel():
    with pytest.raises(ValueError, match="candles"):
        Subscription(channels=["candles"])
