"""Synthetic market data generator with a high rate of edge cases.

All data is generated for the tests, including the corrupted JSON. Timestamps fall on a coarse grid
around midnight, with one microsecond of jitter, so ties and boundary values occur frequently.
Prices and amounts are exactly representable in binary, so sums do not depend on summation order.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapeloom.config import DATATYPES, DAY, EXCHANGES, SECOND, table_name, topic_name
from tapeloom.functions.times import EPOCH
from tapeloom.plans import EXPORTED_DATATYPES
from tapeloom.schemas import (
    DELIVERY_SCHEMA,
    LEVELS_TYPE,
    RAW_SCHEMAS,
    RECORDED_LINE_SCHEMA,
    STORED_SCHEMAS,
    Schema,
)

MIDNIGHT = int(datetime(2025, 3, 6, tzinfo=timezone.utc).timestamp()) * SECOND
SYMBOLS = ["BTC-USDT"] * 6 + ["ETH-USDT", "ETH-USDT", "Ö币-ETH", "btc-usdt"]

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    LEVELS_TYPE: pa.list_(
        pa.struct([("price", pa.float64()), ("amount", pa.float64())])
    ),
}

INPUT_SCHEMAS = {
    **{f"raw_{channel}": schema for channel, schema in RAW_SCHEMAS.items()},
    **{
        table_name(exchange, kind): STORED_SCHEMAS[kind]
        for exchange in EXCHANGES
        for kind in EXPORTED_DATATYPES
    },
    "feed_lines": RECORDED_LINE_SCHEMA,
    "bus_messages": DELIVERY_SCHEMA,
}

RAW_TICKER_TEXTS = [
    *(
        '{"last":%s}' % value
        for value in ['"7.5"', "0", '"1e2"', "null", '""', '"n/a"', "true", "[1]"]
    ),
    '{"top":{"last":3},"last":"4"}',
    '{"top":{"last":3},"Last":5}',
    '{"last":6',
    '{"last":6}}',
    "[6]",
    None,
]


def write(output_dir: Path, seed: int, scale: int = 100) -> None:
    """Write every plan input table as Parquet. A ``scale`` of 0 writes empty tables."""
    for name, rows in _MarketGenerator(seed, scale).inputs().items():
        pq.write_table(
            to_arrow_table(INPUT_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


class _MarketGenerator(random.Random):
    def __init__(self, seed: int, scale: int) -> None:
        super().__init__(seed)
        self.scale = scale

    def inputs(self) -> dict[str, list[dict]]:
        raw = {channel: self.messages(channel) for channel in RAW_SCHEMAS}
        stored = {
            (name, kind): self.stored_rows(name, kind)
            for name in EXCHANGES
            for kind in DATATYPES
        }
        tables = {f"raw_{channel}": rows for channel, rows in raw.items()}
        for (exchange, datatype), rows in stored.items():
            if datatype in EXPORTED_DATATYPES:
                resampled_rows = [
                    row
                    for row in rows
                    for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2]))
                ]
                tables[table_name(exchange, datatype)] = (
                    resampled_rows + rows[40:41] * 30
                )
        tables |= {
            "feed_lines": self.lines(raw),
            "bus_messages": self.deliveries(stored),
        }
        return {name: self.sample(rows, len(rows)) for name, rows in tables.items()}

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def clock(self, count: int):
        """Yield (exchange time, receipt time) pairs in microseconds, in arrival order."""
        now = MIDNIGHT - count * SECOND // 2
        for i in range(count):
            now += self.choice([0, 0, 1, 1, 1, 2, 2, 4, -2]) * SECOND // 4
            now += self.choice([5, 20]) * SECOND if self.random() < 0.02 else 0
            receipt = now + self.mostly(0, -1, 1) - (DAY if i < count // 8 else 0)
            yield receipt - self.mostly(
                0, -1999, 999, 1000, SECOND, 5 * SECOND, 60 * SECOND, DAY
            ), receipt

    def price(self) -> float | None:
        return self.mostly(100 + self.randint(-3, 3) / 2, None, 0.0)

    def amount(self) -> float | None:
        return self.mostly(self.randint(1, 3) / 4, None, 0.0, -1.0)

    def side(self) -> str | None:
        return self.mostly(self.choice(["buy", "sell"]), None, "BUY", "Sell", "unknown")

    def entries(self, sign: int, is_snapshot: bool) -> list | None:
        count = self.choice([0, 3, 90, 90] if is_snapshot else [0, 1, 1, 2, 6])
        entries = []
        for _ in range(count):
            depth = (
                self.randint(1, 50)
                if is_snapshot or self.random() < 0.5
                else self.randint(-1, 2)
            )
            amount = self.amount() if is_snapshot or self.random() < 0.6 else 0.0
            entry = {"price": 100 - sign * depth / 2, "amount": amount}
            entries.append(
                self.mostly(
                    entry, entry, None, {"amount": 1.0}, {**entry, "price": 0.0}
                )
            )
        return self.mostly(entries, entries, None)

    def messages(self, channel: str) -> list[dict]:
        rows, msg_no, sequence_numbers = [], -50, {}
        for event, receipt in self.clock(self.scale * (8 if channel == "book" else 4)):
            msg_no += self.choice([1, 1, 3, 10**9])
            exchange = self.mostly(
                self.choice(["ALDER", "ALDER", "BIRCH"]), "Alder", "CEDAR", "BIRCH "
            )
            row = {
                "msg_no": msg_no,
                "exchange": exchange,
                "symbol": self.choice(SYMBOLS),
                "timestamp": self.mostly(event / SECOND, None, 0.0),
                "receipt_timestamp": receipt / SECOND
                + self.mostly(0, 3e-7, 2**-7, -30),
            }
            if channel == "trades":
                row |= {
                    "side": self.side(),
                    "price": self.price(),
                    "amount": self.amount(),
                }
            elif channel == "ticker":
                row |= {
                    "bid": self.price(),
                    "ask": self.price(),
                    "last": self.choice([None, 0.0, 9.0]),
                }
                row["raw"] = self.choice(RAW_TICKER_TEXTS)
            else:
                key = (exchange.lower(), row["symbol"])
                is_snapshot = self.random() < 0.06
                sequence_numbers[key] = sequence_numbers.get(key, 0) + self.mostly(
                    1, 0, 2, 7, -3
                )
                row |= {
                    "sequence_number": self.mostly(sequence_numbers[key], None),
                    "checksum": self.choice([None, str(msg_no)]),
                    "is_snapshot": is_snapshot,
                    "bids": self.entries(1, is_snapshot),
                    "asks": self.entries(-1, is_snapshot),
                }
            rows.append(row)
        return rows

    def stored_rows(self, exchange: str, datatype: str) -> list[dict]:
        rows = []
        for i, (event, receipt) in enumerate(self.clock(self.scale * 3)):
            values = {
                "exchange": exchange,
                "symbol": self.mostly(
                    self.choice(SYMBOLS), f"ONLY-{datatype}", *SYMBOLS
                ),
                "side": (
                    self.side() if datatype == "trades" else self.choice(["bid", "ask"])
                ),
                "amount": self.amount(),
                "seq_id": self.mostly(i // 2, None, 0),
                "is_snapshot": self.mostly(False, True, None),
                "spread": self.mostly(0.5, None, 0.0, -0.25),
                "imbalance_5": self.mostly(self.randint(-5, 5) / 5, None, 2.0),
                "event_ts": self.mostly(
                    _micros_to_datetime(event),
                    None,
                    EPOCH,
                    _micros_to_datetime(MIDNIGHT - 900 * SECOND),
                ),
                "receipt_ts": self.mostly(
                    _micros_to_datetime(receipt),
                    None,
                    _micros_to_datetime(MIDNIGHT - 900 * SECOND),
                ),
                "ingest_ts": self.mostly(_micros_to_datetime(receipt + 5), None),
            }
            prices = {
                name: self.price()
                for name, dtype in STORED_SCHEMAS[datatype].items()
                if dtype == "double"
            }
            rows.append(
                {name: (prices | values).get(name) for name in STORED_SCHEMAS[datatype]}
            )
        return rows

    def text(self, fields: dict) -> str:
        """Serialize fields to JSON, occasionally mutating them or corrupting the output."""
        name = self.choice(list(fields))
        mutations = [
            {name: value} for value in ("n/a", "", "1.5", 2.5, True, [1], {"a": 1})
        ]
        extra_fields = [
            {"rev": 2},
            {"Symbol": "?"},
            {"région": None},
            {"origin": {"price": "x"}},
        ]
        fields = fields | self.mostly({}, *mutations) | self.mostly({}, *extra_fields)
        fields.pop(self.mostly(None, *fields), None)
        json_options = self.mostly(
            {"separators": (",", ":"), "ensure_ascii": False}, {}, {"indent": 1}
        )
        text = json.dumps(fields, default=self.iso_time, **json_options).replace(
            "\n", " "
        )
        return self.mostly(
            text, text, text[:-1], text + "}", text + text, f"[{text}]", "", "null"
        )

    def iso_time(self, timestamp: datetime) -> str:
        with_offset = timestamp.astimezone(
            timezone(timedelta(hours=-3, minutes=-30))
        ).isoformat()
        valid = self.choice(
            [
                timestamp.isoformat(),
                timestamp.isoformat().replace("+00:00", "Z"),
                with_offset,
            ]
        )
        return self.mostly(
            valid, valid, valid, "2025-02-30T00:00:00Z", "2025-03-06T00:00:00"
        )

    def lines(self, raw: dict[str, list[dict]]) -> list[dict]:
        lines = []
        for channel, rows in raw.items():
            for row in rows[: self.scale * 2]:
                fields = {"channel": self.mostly(channel, channel, "heartbeat"), **row}
                quoted_fields = json.loads(json.dumps(fields), parse_float=str)
                lines.append(self.text(self.choice([fields, quoted_fields])))
        return [{"line_no": 3 * i, "line": line} for i, line in enumerate(lines)]

    def deliveries(self, stored: dict[tuple[str, str], list[dict]]) -> list[dict]:
        deliveries = []
        for route, rows in stored.items():
            for row, (_, now) in zip(rows, self.clock(self.scale // 2)):
                topic = topic_name(*route)
                delivery = {
                    "message_id": len(deliveries),
                    "topic": self.mostly(
                        topic, topic.upper(), "crypto.cedar.l2", "crypto.alder.candles"
                    ),
                    "key": self.mostly(row["symbol"], None),
                    "value": self.mostly(self.text(row), self.text(row), None),
                    "publish_ts": _micros_to_datetime(now),
                }
                deliveries += [delivery] * self.mostly(1, 2, 3)
        return deliveries


def _micros_to_datetime(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)
