"""Reconstruct full order books at selected points in the feed using only aggregation.

A level is resting if its latest entry since the instrument's last snapshot has a positive amount.
This requires no replay: entries are reduced to the latest one per level before the shuffle.

A book is stored as one row per level, plus a sentinel row with a null side. The sentinel
distinguishes an empty book, which accepts deltas, from a missing book, which does not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT
from tapeloom.functions.levels import deduplicate_entries
from tapeloom.runtime import broadcast_if_small
from tapeloom.schemas import LEVELS_TYPE

BOOK_ROW_SCHEMA = {
    "exchange": "string",
    "symbol": "string",
    "side": "string",
    "price": "double",
    "amount": "double",
}

# The msg_no of rows that seed a replay with saved state. It sorts before every real message.
OPENING_MSG_NO = -(2**63)

_SIDE_COLUMNS = {"'bid'": "_bids", "'ask'": "_asks"}

# Sentinel entry added to every message. It is retained if and only if the book exists.
_SENTINEL_SIDE = {"null": "array(struct(null as price, 1 as amount))"}


def explode_entries(
    messages: DataFrame, bids: Column, asks: Column, *columns: Column | str
) -> DataFrame:
    """Explode bids and asks into one row per entry: ``columns``, side, place (1-based), price and amount."""
    return _explode_sides(
        messages.select(*columns, bids.alias("_bids"), asks.alias("_asks")),
        _SIDE_COLUMNS,
    )


def compute_message_bounds(messages: DataFrame, *segment_cols: str) -> DataFrame:
    """Return the msg_no of the first snapshot, last snapshot and last message per instrument and segment."""
    snapshot_no = F.expr("if(is_snapshot, msg_no, null)")
    return messages.groupBy(*INSTRUMENT, *segment_cols).agg(
        F.min(snapshot_no).alias("first_snapshot_no"),
        F.max(snapshot_no).alias("last_snapshot_no"),
        F.max("msg_no").alias("last_msg_no"),
    )


def merge_message_bounds(marks: DataFrame) -> DataFrame:
    """Roll up per-segment ``compute_message_bounds`` output to one row per instrument."""
    max_aggs = [F.max(name).alias(name) for name in ("last_snapshot_no", "last_msg_no")]
    return marks.groupBy(*INSTRUMENT).agg(
        F.min("first_snapshot_no").alias("first_snapshot_no"), *max_aggs
    )


def build_segment_end_books(messages: DataFrame, segment_col: str) -> DataFrame:
    """Return each instrument's book at the end of each of its segments.

    ``segment_col`` is an integer column that increases with msg_no in small steps, such as a day index.
    """
    segments_expr = f"explode(sequence({segment_col}, stands_through)) as {segment_col}"
    return compute_resting_levels(messages, segment_col).selectExpr(
        *INSTRUMENT, segments_expr, "side", "price", "amount"
    )


def compute_resting_levels(
    messages: DataFrame, segment_col: str, marks: DataFrame | None = None
) -> DataFrame:
    """Return one row per level that a segment sets and leaves resting, valid through segment ``stands_through``.

    A segment's latest entry for a level is valid until the next snapshot or its ``next_change`` segment.
    Pass per-segment ``compute_message_bounds`` output as ``marks`` to avoid an extra scan.
    """
    if marks is None:
        marks = compute_message_bounds(messages, segment_col)
    instrument_window = Window.partitionBy(*INSTRUMENT)
    later_segments = instrument_window.orderBy(F.desc(segment_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_reset = F.expr(f"min(if(last_snapshot_no is null, null, {segment_col}))").over(
        later_segments
    )
    snapshots = marks.select(
        *INSTRUMENT,
        segment_col,
        F.max("last_snapshot_no")
        .over(instrument_window.orderBy(segment_col))
        .alias("base_no"),
        F.coalesce(
            next_reset - 1, F.max(segment_col).over(later_segments), segment_col
        ).alias("base_until"),
    )
    level_window = Window.partitionBy("price", "side", *INSTRUMENT).orderBy(segment_col)
    valid_through_expr = "least(next_change - 1, base_until) as stands_through"
    return (
        _get_latest_entries(messages, segment_col)
        .withColumn("next_change", F.lead(segment_col).over(level_window))
        .join(snapshots, [*INSTRUMENT, segment_col])
        .filter("amount > 0 and msg_no >= base_no")
        .selectExpr(
            *INSTRUMENT,
            segment_col,
            valid_through_expr,
            "side",
            "price",
            "amount",
            "next_change",
        )
    )


def build_final_books(messages: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Return each instrument's final book. Pass per-instrument message bounds as ``marks`` to avoid a scan."""
    if marks is None:
        marks = broadcast_if_small(
            compute_message_bounds(messages.filter("is_snapshot"))
        )
    since_last_snapshot = messages.join(marks, INSTRUMENT).filter(
        "msg_no >= last_snapshot_no"
    )
    return (
        _get_latest_entries(since_last_snapshot)
        .filter("amount > 0")
        .select(*BOOK_ROW_SCHEMA)
    )


def to_opening_messages(books: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert book rows to a multi-row opening snapshot that sorts before every real message."""
    level_expr = "array(struct(price, amount))"
    return books.select(
        *INSTRUMENT,
        *columns,
        F.lit(OPENING_MSG_NO).alias("msg_no"),
        F.lit(True).alias("is_snapshot"),
        F.expr(f"if(side = 'bid', {level_expr}, null) as bids"),
        F.expr(f"if(side = 'ask', {level_expr}, null) as asks"),
    )


def _get_latest_entries(messages: DataFrame, *segment_cols: str) -> DataFrame:
    """Return the latest msg_no and amount per instrument, segment and level."""
    side_arrays = [
        deduplicate_entries("bids").alias("_bids"),
        deduplicate_entries("asks").alias("_asks"),
    ]
    return (
        _explode_sides(
            messages.select(*INSTRUMENT, *segment_cols, "msg_no", *side_arrays),
            _SIDE_COLUMNS | _SENTINEL_SIDE,
        )
        .groupBy(*INSTRUMENT, *segment_cols, "side", "price")
        .agg(
            F.max("msg_no").alias("msg_no"),
            F.max_by("amount", "msg_no").alias("amount"),
        )
    )


def _explode_sides(df: DataFrame, sides: dict[str, str]) -> DataFrame:
    passthrough_cols = [
        f"`{name}`" for name in df.columns if name not in ("_bids", "_asks")
    ]
    stack_args = ", ".join(
        f"{side}, cast({entries} as {LEVELS_TYPE})" for side, entries in sides.items()
    )
    return (
        df.selectExpr(
            *passthrough_cols, f"stack({len(sides)}, {stack_args}) as (side, entries)"
        )
        .selectExpr(*passthrough_cols, "side", "posexplode(entries) as (index, entry)")
        .selectExpr(
            *passthrough_cols,
            "side",
            "index + 1 as place",
            "entry.price",
            "entry.amount",
        )
    )
