"""Naive row-by-row reference implementations used to validate the Spark jobs."""

import json
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime

from tapeloom.schemas import LEVELS_TYPE, RAW_SCHEMAS

TYPE_MISMATCH = object()


def books(messages: list[dict]):
    """Yield each message with the full order book after applying it, best levels first.

    Messages that precede a book's first snapshot are skipped.
    """
    state = {}
    for message in sorted(messages, key=lambda message: message["msg_no"]):
        key = message["exchange"].lower(), message["symbol"]
        if message["is_snapshot"]:
            state[key] = {"bids": {}, "asks": {}}
        if key not in state:
            continue
        for side, amounts in state[key].items():
            for entry in message[side] or []:
                if entry and None not in entry.values():
                    amounts[entry["price"]] = entry["amount"]
        yield message, {
            side: sorted(
                (level for level in amounts.items() if level[1] > 0),
                reverse=side == "bids",
            )
            for side, amounts in state[key].items()
        }


def filter_stored_entries(message: dict, book: dict) -> dict:
    """Filter a message to the entries stored as level rows, given the book after applying it."""
    sides = {}
    for side, levels in book.items():
        top_levels = dict(levels[:30])
        entries = [
            entry
            for entry in message[side] or []
            if entry and None not in entry.values()
        ]
        if message["is_snapshot"]:
            entries = [
                {"price": price, "amount": amount}
                for price, amount in top_levels.items()
            ]
        elif message["timestamp"] is None:
            entries = []
        sides[side] = [
            entry
            for entry in entries
            if entry["amount"] <= 0 or entry["price"] in top_levels
        ]
    return message | sides


def apply_rate_limit(rows: list[tuple], interval: int) -> set[int]:
    """Apply a per-key rate limit to (key, row number, timestamp) rows and return the accepted row numbers."""
    last_accepted_ts, accepted = {}, set()
    for key, row_no, timestamp in sorted(rows):
        if key not in last_accepted_ts or timestamp - last_accepted_ts[key] >= interval:
            last_accepted_ts[key] = timestamp
            accepted.add(row_no)
    return accepted


def cast_json_value(value: object, dtype: str, allow_quoted: bool) -> object:
    """Cast a parsed JSON value to the given SQL type, or return ``TYPE_MISMATCH``."""
    if value is None or type(value) is {
        "string": str,
        "boolean": bool,
        "bigint": int,
    }.get(dtype):
        return value
    is_string = isinstance(value, str)
    if dtype == "double":
        is_quoted = (
            allow_quoted
            and is_string
            and re.fullmatch(r"[+-]?[\d.]+([eE][+-]?\d+)?", value)
        )
        if (type(value) in (int, float) or is_quoted) and math.isfinite(float(value)):
            return float(value)
    if dtype == "timestamp" and is_string:
        try:
            timestamp = datetime.fromisoformat(value)
        except ValueError:
            return TYPE_MISMATCH
        return timestamp if timestamp.tzinfo else TYPE_MISMATCH
    if (
        dtype == LEVELS_TYPE
        and type(value) is list
        and all(isinstance(entry, dict | None) for entry in value)
    ):
        entries = [
            (
                None
                if entry is None
                else {
                    name: cast_json_value(entry.get(name), "double", allow_quoted)
                    for name in ("price", "amount")
                }
            )
            for entry in value
        ]
        return (
            TYPE_MISMATCH
            if any(entry and TYPE_MISMATCH in entry.values() for entry in entries)
            else entries
        )
    return TYPE_MISMATCH


def parse_recorded_line(line: str) -> dict:
    """Parse a feed line and return its status, plus its channel and fields if it is valid."""
    try:
        document = json.loads(line)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return {"status": "malformed"}
    channel = document.get("channel")
    if channel not in list(RAW_SCHEMAS):
        return {"status": "unknown_channel"}
    schema = {
        name: dtype for name, dtype in RAW_SCHEMAS[channel].items() if name != "msg_no"
    }
    fields = {
        name: cast_json_value(document.get(name), dtype, True)
        for name, dtype in schema.items()
    }
    if TYPE_MISMATCH in fields.values():
        return {"status": "bad_value"}
    if any(
        fields.get(name, "") is None
        for name in ("exchange", "symbol", "receipt_timestamp", "is_snapshot")
    ):
        return {"status": "missing_field"}
    return {"status": "ok", "channel": channel, **fields}


def compute_clipped_stats(latencies: list[int]) -> tuple:
    """Sigma-clip latencies and return (row count, retained count, passes that removed outliers, mean, stddev)."""
    retained, passes = latencies, 0
    while True:
        mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev + 1]
        if len(inliers) == len(retained):
            return len(latencies), len(retained), passes, mean, stddev
        retained, passes = inliers, passes + 1


def compute_asset_prices(rates: dict[str, float]) -> dict[str, tuple]:
    """Return (hops, symbol, USDT price) for each asset, given one day's rates keyed by symbol."""
    edges = defaultdict(list)
    for symbol, rate in rates.items():
        assets = symbol.split("-")
        if len(assets) == 2 and all(assets) and assets[0] != assets[1]:
            edges[assets[0]].append((symbol.encode(), assets[1], rate))
            edges[assets[1]].append((symbol.encode(), assets[0], 1 / rate))
    resolved = {"USDT": (0, None, 1.0)}
    for hops in range(1, len(edges)):
        for asset in edges.keys() - resolved.keys():
            candidates = [
                edge
                for edge in edges[asset]
                if resolved.get(edge[1], [None])[0] == hops - 1
            ]
            if candidates:
                symbol, neighbour, factor = min(candidates)
                resolved[asset] = (
                    hops,
                    symbol.decode(),
                    resolved[neighbour][2] * factor,
                )
    return {asset: resolved.get(asset, (None, None, None)) for asset in edges}


def percentile_range(values: list, percentile: int) -> list:
    """Return the sorted values between the nearest-rank percentiles at ``percentile`` +/- 0.5, inclusive."""
    sorted_values = sorted(values)
    low, high = (
        -(-len(sorted_values) * (2 * percentile + offset) // 200) for offset in (-1, 1)
    )
    return sorted_values[max(low, 1) - 1 : high]
