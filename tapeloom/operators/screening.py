"""Validate raw messages before ingestion.

A single invalid message would otherwise fail a stream on every restart. Instead, it is tagged with
the first applicable ``reason``:

- ``unknown_exchange``: the lowercased exchange is not configured;
- ``no_snapshot``: a delta arrived before its instrument's first snapshot;
- ``missing_timestamp``: a delta, trade or ticker has no exchange timestamp (zero is valid);
- ``missing_value``: a trade is missing its price or amount;
- ``bad_last``: a ticker's last price falls back to the raw payload, where it is not numeric.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import EXCHANGES
from tapeloom.functions.json_fields import parse_json_object
from tapeloom.operators.book_state import compute_message_bounds
from tapeloom.operators.documents import with_column_once
from tapeloom.runtime import broadcast_if_small

_VALIDATION_RULES = {
    "book": {
        "no_snapshot": "not is_snapshot and not coalesce(_first_snapshot_no < msg_no, false)",
        "missing_timestamp": "not is_snapshot and timestamp is null",
    },
    "trades": {
        "missing_timestamp": "timestamp is null",
        "missing_value": "price is null or amount is null",
    },
    "ticker": {"missing_timestamp": "timestamp is null", "bad_last": "_bad_last"},
}


class RejectedMessageError(ValueError):
    """Raised when a message fails validation in strict mode."""


def validate_messages(
    messages: DataFrame,
    channel: str,
    exchanges: Sequence[str] = EXCHANGES,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Add a rejection ``reason``, null for accepted messages. Tickers also get ``last_price``.

    For book messages, pass the per-instrument message bounds for ``exchanges`` as ``marks`` to avoid a scan.
    """
    prepare = {
        "book": partial(_with_first_snapshot, marks=marks),
        "ticker": _with_last_price,
    }.get(channel)
    prepared = prepare(messages) if prepare else messages
    is_known_exchange = F.coalesce(F.lower("exchange").isin(*exchanges), F.lit(False))
    reason = F.when(~is_known_exchange, "unknown_exchange")
    for name, condition in _VALIDATION_RULES[channel].items():
        reason = reason.when(F.expr(condition), name)
    return prepared.withColumn("reason", reason).drop("_first_snapshot_no", "_bad_last")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason is null")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("reason is not null")


def raise_if_rejected(rejected: DataFrame, channel: str) -> None:
    """Raise ``RejectedMessageError`` if any message was rejected."""
    example = rejected.select("msg_no", "reason").first()
    if example:
        raise RejectedMessageError(
            f"{channel} message {example.msg_no}: {example.reason}"
        )


def _with_first_snapshot(messages: DataFrame, marks: DataFrame | None) -> DataFrame:
    if marks is None:
        marks = broadcast_if_small(
            compute_message_bounds(
                messages.filter("is_snapshot").withColumn(
                    "exchange", F.lower("exchange")
                )
            )
        )
    first_snapshots = marks.selectExpr(
        "exchange as _exchange",
        "symbol as _symbol",
        "first_snapshot_no as _first_snapshot_no",
    )
    join_condition = F.expr("lower(exchange) = _exchange and symbol = _symbol")
    return messages.join(first_snapshots, join_condition, "left").drop(
        "_exchange", "_symbol"
    )


def _with_last_price(tickers: DataFrame) -> DataFrame:
    """Add ``last_price`` from ``last``, parsing ``raw`` as a fallback only when ``last`` is null or zero."""
    parsed_raw = parse_json_object(
        "if(last != 0, null, raw)", {"last": "double"}, quoted_numbers=True
    )
    price_cols = {
        "last_price": F.expr("if(last != 0, last, _raw.last)"),
        "_bad_last": F.expr("array_size(_raw.misfits) > 0"),
    }
    return (
        with_column_once(tickers, "_raw", parsed_raw)
        .withColumns(price_cols)
        .drop("_raw")
    )
