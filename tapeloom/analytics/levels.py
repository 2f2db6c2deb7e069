"""Price level lifecycle analytics. Each level depends only on its own entries, so no replay is needed.

Inputs are raw book messages with lowercase exchange names.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import BOOK_DEPTH, INSTRUMENT
from tapeloom.functions.levels import (
    best_price_sort_key,
    best_levels,
    deduplicate_entries,
)
from tapeloom.functions.times import from_epoch, timestamp_or_now, micros_between
from tapeloom.operators.book_replay import slice_messages
from tapeloom.operators.book_state import explode_entries, build_final_books
from tapeloom.operators.slices import (
    Slices,
    agg_following,
    next_row,
    previous_row,
    agg_through_current,
)
from tapeloom.runtime import broadcast_if_small, union_all

LEVEL_KEYS = [*INSTRUMENT, "side", "price"]


def rebuild_books_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild each instrument's full-depth book through the last message received by ``as_of``."""
    received = messages.filter(
        from_epoch("receipt_timestamp") <= timestamp_or_now(as_of)
    )
    cutoffs = broadcast_if_small(
        received.groupBy(*INSTRUMENT).agg(F.max("msg_no").alias("last_no"))
    )
    books = build_final_books(
        messages.join(cutoffs, INSTRUMENT).filter("msg_no <= last_no")
    )
    level_rank = F.row_number().over(
        Window.partitionBy(*INSTRUMENT, "side").orderBy(best_price_sort_key())
    )
    return books.filter("side is not null").select(
        *INSTRUMENT, "side", level_rank.alias("level"), "price", "amount"
    )


def build_level_history(messages: DataFrame) -> DataFrame:
    """Return one row per message interval in which a price level's amount was constant.

    A level is in the book after message m if ``from_msg_no <= m`` and ``to_msg_no`` is null or
    greater than m. An entry is valid until the next entry at that price or the next snapshot,
    whichever comes first. If that message repeats the same amount, the intervals are merged.
    """
    timestamped_messages = messages.withColumn(
        "receipt_ts", from_epoch("receipt_timestamp")
    )
    header_cols = [*INSTRUMENT, "msg_no", "receipt_ts"]
    entries = explode_entries(
        _with_next_snapshot(
            timestamped_messages, slice_messages(messages), "receipt_ts"
        ),
        deduplicate_entries("bids"),
        deduplicate_entries("asks"),
        *header_cols,
        F.col("next_snapshot.msg_no").alias("reset_no"),
        F.col("next_snapshot.receipt_ts").alias("reset_ts"),
    )
    neighbours = {
        "previous": previous_row("msg_no", "amount", "reset_no"),
        "following": next_row("msg_no", "amount", "receipt_ts"),
    }
    is_continuation = (
        "previous.amount = amount and (previous.reset_no < msg_no) is not true"
    )
    interval_start = agg_through_current(
        F.max, F.expr(f"if({is_continuation}, null, struct(msg_no, receipt_ts))")
    )
    raw_entries = explode_entries(
        messages, F.col("bids"), F.col("asks"), *INSTRUMENT, "msg_no"
    )
    end_ts = F.expr("if(to_msg_no = reset_no, reset_ts, following.receipt_ts)")
    return (
        Slices.balanced(raw_entries, LEVEL_KEYS, ["msg_no"])
        .running_in_steps(entries, neighbours, {"start": interval_start})
        .withColumn("to_msg_no", F.least("following.msg_no", "reset_no"))
        .filter(
            "amount > 0 and (following.amount = amount and following.msg_no = to_msg_no) is not true"
        )
        .select(
            *LEVEL_KEYS,
            F.col("start.msg_no").alias("from_msg_no"),
            "to_msg_no",
            "amount",
            micros_between("start.receipt_ts", end_ts).alias("lifetime_us"),
        )
    )


def compute_snapshot_drift(messages: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Reconcile the rebuilt book against each snapshot after an instrument's first.

    Within the top ``depth`` levels, ``missing`` counts levels found only in the snapshot and ``stale``
    those found only in the rebuilt book. ``deltas`` counts the messages since the previous snapshot.
    """
    snapshot_keys = ["checked_at", *INSTRUMENT]
    preceding_messages = (
        _with_next_snapshot(messages, slice_messages(messages))
        .withColumn("checked_at", F.col("next_snapshot.msg_no"))
        .filter("checked_at is not null")
    )
    level_rank = F.row_number().over(
        Window.partitionBy(*snapshot_keys, "side").orderBy(best_price_sort_key())
    )
    rebuilt_levels = (
        explode_entries(
            preceding_messages,
            deduplicate_entries("bids"),
            deduplicate_entries("asks"),
            *snapshot_keys,
            "msg_no",
        )
        .groupBy(*snapshot_keys, "side", "price")
        .agg(F.max_by("amount", "msg_no").alias("kept"))
        .filter("kept > 0")
        .withColumn("place", level_rank)
        .filter(F.col("place") <= depth)
    )
    snapshots = messages.filter("is_snapshot").withColumnRenamed("msg_no", "checked_at")
    bids = best_levels("bids", "bid", depth)
    asks = best_levels("asks", "ask", depth)
    snapshot_levels = explode_entries(
        snapshots, bids, asks, *snapshot_keys
    ).withColumnRenamed("amount", "sent")
    drift_counts = (
        union_all([rebuilt_levels, snapshot_levels])
        .groupBy(*snapshot_keys, "side", "price")
        .agg(F.max("kept").alias("kept"), F.max("sent").alias("sent"))
        .groupBy(*snapshot_keys)
        .agg(
            F.expr("count_if(kept = sent) as matching"),
            F.expr("count_if(kept != sent) as changed"),
            F.expr("count_if(kept is null) as missing"),
            F.expr("count_if(sent is null) as stale"),
        )
    )
    count_cols = ["matching", "changed", "missing", "stale"]
    return (
        preceding_messages.groupBy(*snapshot_keys)
        .agg(F.expr("count_if(not is_snapshot) as deltas"))
        .join(drift_counts, snapshot_keys, "left")
        .fillna(0, count_cols)
        .select(F.col("checked_at").alias("msg_no"), *INSTRUMENT, "deltas", *count_cols)
    )


def _with_next_snapshot(
    messages: DataFrame, slices: Slices, *columns: str
) -> DataFrame:
    """Add a ``next_snapshot`` struct of msg_no and ``columns``, dropping messages before the first snapshot."""
    snapshot = F.when(F.col("is_snapshot"), F.struct("msg_no", *columns))
    annotated_messages = slices.running(
        messages,
        has_book=agg_through_current(F.max, "is_snapshot"),
        next_snapshot=agg_following(F.min, snapshot),
    )
    return annotated_messages.filter("has_book").select(
        *INSTRUMENT, "msg_no", "is_snapshot", "bids", "asks", *columns, "next_snapshot"
    )
