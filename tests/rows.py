"""Helpers for building small test DataFrames and collecting results."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tapeloom.schemas import Schema
from tests.awkward_market import to_arrow_table

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def frame(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from partial rows.

    Rows default to a single instrument, fixed timestamps and a ``msg_no`` counting from 1.
    Other missing fields are null.
    """
    defaults = {
        "exchange": "alder",
        "symbol": "BTC-USDT",
        "timestamp": 1.0,
        "receipt_timestamp": 2.0,
    }
    records = [
        {**defaults, "msg_no": msg_no, **row} for msg_no, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(to_arrow_table(schema, records))


def delta(bids=(), asks=(), **fields) -> dict:
    """Build an order book delta message from the changed (price, amount) levels."""
    return {"is_snapshot": False, "bids": list(bids), "asks": list(asks), **fields}


def snapshot(bids=(), asks=(), **fields) -> dict:
    """Build a full order book snapshot message."""
    return delta(bids, asks, is_snapshot=True, **fields)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.orderBy(*columns).select(*columns))
    ]


def collect_metrics(df: DataFrame) -> list[tuple]:
    """Collect a single-instrument result as sorted tuples, excluding ``exchange`` and ``symbol``."""
    return collect_tuples(df, *df.drop("exchange", "symbol").columns)
