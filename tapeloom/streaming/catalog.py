"""Registry mapping each live table name to its start function and its input streams from a feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tapeloom.sources.dataset import Dataset
from tapeloom.streaming import dedup, enrichment, gap_alerts, monitors, sessions
from tapeloom.streaming.runner import LiveTable, Run

LIVE_TABLES: dict[
    str, tuple[Callable[..., LiveTable], Callable[[Dataset], list[DataFrame | Dataset]]]
] = {
    "trade_bars": (monitors.keep_trade_bars, lambda feed: [feed.raw("trades")]),
    "latency_windows": (monitors.keep_latency_windows, lambda feed: [feed.raw("book")]),
    "alignment_status": (
        monitors.keep_alignment_status,
        lambda feed: [feed.messages(["book", "trades"])],
    ),
    "latest_quotes": (monitors.keep_latest_quotes, lambda feed: [feed.raw("ticker")]),
    "gap_alerts": (gap_alerts.keep_gap_alerts, lambda feed: [feed]),
    "sessions": (sessions.keep_sessions, lambda feed: [feed.messages()]),
    "quoted_trades": (
        enrichment.keep_quoted_trades,
        lambda feed: [feed.raw("trades"), feed.raw("ticker")],
    ),
    "distinct_messages": (
        dedup.keep_distinct_messages,
        lambda feed: [feed.deliveries()],
    ),
}


def start_live_table(
    name: str, feed: Dataset, root: str, trigger_interval: str | None = None
) -> LiveTable:
    """Start or resume the live table ``root/live/name`` on a streaming ``feed``."""
    start_fn, get_inputs = LIVE_TABLES[name]
    return start_fn(
        *get_inputs(feed),
        f"{root}/live/{name}",
        Run(f"{root}/checkpoints/live_{name}", trigger_interval),
    )
