"""Explicit schemas for the feed, the bus and the warehouse tables. Schemas are never inferred.

A schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

LEVELS_TYPE = "array<struct<price:double,amount:double>>"

_INSTRUMENT_FIELDS = {"exchange": "string", "symbol": "string"}

# msg_no is the arrival order; the exchange and collector timestamps are in epoch seconds.
_MESSAGE_FIELDS = {
    "msg_no": "bigint",
    **_INSTRUMENT_FIELDS,
    "timestamp": "double",
    "receipt_timestamp": "double",
}

RAW_SCHEMAS: dict[str, Schema] = {
    "trades": {
        **_MESSAGE_FIELDS,
        "side": "string",
        "price": "double",
        "amount": "double",
    },
    "ticker": {
        **_MESSAGE_FIELDS,
        "bid": "double",
        "ask": "double",
        "last": "double",
        "raw": "string",
    },
    "book": {
        **_MESSAGE_FIELDS,
        "sequence_number": "bigint",
        "checksum": "string",
        "is_snapshot": "boolean",
        "bids": LEVELS_TYPE,
        "asks": LEVELS_TYPE,
    },
}

_TIMESTAMP_FIELDS = {
    "event_ts": "timestamp",
    "receipt_ts": "timestamp",
    "ingest_ts": "timestamp",
}

# Schemas of the warehouse tables, also used for the message payloads on the bus.
STORED_SCHEMAS: dict[str, Schema] = {
    "trades": {
        **_INSTRUMENT_FIELDS,
        "side": "string",
        "amount": "double",
        "price": "double",
        "id": "string",
        "type": "string",
        **_TIMESTAMP_FIELDS,
    },
    "l2": {
        **_INSTRUMENT_FIELDS,
        "side": "string",
        "price": "double",
        "amount": "double",
        "checksum": "string",
        "seq_id": "bigint",
        "is_snapshot": "boolean",
        "type": "string",
        **_TIMESTAMP_FIELDS,
    },
    "ticker": {
        **_INSTRUMENT_FIELDS,
        "bid": "double",
        "ask": "double",
        "last": "double",
        **_TIMESTAMP_FIELDS,
    },
    "factors": {
        **_INSTRUMENT_FIELDS,
        "mid_price": "double",
        "spread": "double",
        "imbalance_5": "double",
        "best_bid": "double",
        "best_ask": "double",
        "checksum": "string",
        **_TIMESTAMP_FIELDS,
    },
}

ENVELOPE_SCHEMA: Schema = {
    "msg_no": "bigint",
    "key": "string",
    "value": "string",
    "topic": "string",
}

DELIVERY_SCHEMA: Schema = {
    "message_id": "bigint",
    "topic": "string",
    "key": "string",
    "value": "string",
    "publish_ts": "timestamp",
}

RECORDED_LINE_SCHEMA: Schema = {"line_no": "bigint", "line": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
