"""A live table of activity sessions per channel and instrument.

Spark's session windows either emit a session only after the watermark closes it or rewrite every
session in each batch. Instead, each batch appends its own intervals, which are merged into sessions on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.times import interval_index
from tapeloom.operators.intervals import merge_intervals
from tapeloom.operators.normalize import with_timestamps
from tapeloom.sources.table import Table, partition_by_day
from tapeloom.streaming.change_log import ChangeLog
from tapeloom.streaming.runner import LiveTable, Run, start

STREAM_KEYS = ["channel", *INSTRUMENT]
FIRST = "first_receipt_ts"
LAST = "last_receipt_ts"

SESSION_SCHEMA = {
    **dict.fromkeys(STREAM_KEYS, "string"),
    FIRST: "timestamp",
    LAST: "timestamp",
    "messages": "bigint",
}


def keep_sessions(
    messages: DataFrame, path: str, run: Run, gap: int = STALE_AFTER
) -> LiveTable:
    """Sessionize messages, splitting on inactivity of ``gap`` or more. Open sessions are included."""
    keys = [*STREAM_KEYS, FIRST]
    table = Table(
        messages.sparkSession,
        path,
        SESSION_SCHEMA,
        partition_by_day(FIRST, "start_date"),
        keys,
    )
    change_log = ChangeLog(
        table,
        keys,
        lambda df: merge_intervals(df, STREAM_KEYS, FIRST, LAST, "messages", gap),
    )
    stream = with_timestamps(messages).select(*STREAM_KEYS, "receipt_ts")
    return LiveTable(
        start(
            stream,
            lambda batch: change_log.add(batch, _aggregate_intervals(batch.rows, gap)),
            run,
        ),
        change_log.read,
    )


def _aggregate_intervals(messages: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate to one row per key and time bucket of length ``gap``, since those messages share a session."""
    grouped = messages.groupBy(*STREAM_KEYS, interval_index("receipt_ts", gap))
    return grouped.agg(
        F.min("receipt_ts").alias(FIRST),
        F.max("receipt_ts").alias(LAST),
        F.count("*").alias("messages"),
    ).select(*SESSION_SCHEMA)
