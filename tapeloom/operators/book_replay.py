"""Reconstruct the order book after every message.

A snapshot replaces the book. An entry sets the amount at its price, the last one in a message
wins, an amount of zero or less removes the level, and incomplete entries are ignored. Books are
kept at full depth, so that deeper levels move up when better ones are removed.

A high-volume instrument can go for days without a snapshot. Its messages are split into slices, each
slice's opening book is computed by aggregation, and all slices are replayed in parallel. A task
holds one book and one Arrow batch in memory at a time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT
from tapeloom.functions.levels import best_price_sort_key
from tapeloom.operators.book_state import (
    OPENING_MSG_NO,
    to_opening_messages,
    compute_resting_levels,
)
from tapeloom.operators.kernels.book import fold_books
from tapeloom.operators.slices import SLICE_COL, Slices
from tapeloom.runtime import union_all
from tapeloom.schemas import LEVELS_TYPE, to_ddl

_FILLS_TYPE = "array<struct<unspent: double, amount: double>>"


def slice_messages(messages: DataFrame) -> Slices:
    """Split each instrument's messages into balanced slices in arrival order."""
    return Slices.balanced(messages, INSTRUMENT, ["msg_no"])


def replay(
    messages: DataFrame,
    *,
    top: int = 0,
    before: bool = False,
    shown: int = 0,
    hashed: Sequence[int] = (),
    notionals: Sequence[float] = (),
    keep: Sequence[str] = (),
    only: str = "true",
    slices: Slices | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Replay each instrument from its first snapshot, returning one row per message that matches ``only``.

    Each row has msg_no, exchange, symbol and the columns in ``keep``, followed by arrays of levels:

    - with ``top``, ``bids`` and ``asks``: that many top levels after the message, best first;
    - with ``top`` and ``before``, ``bids_before`` and ``asks_before``: the same before the message;
    - with ``shown``, ``bids_shown`` and ``asks_shown``: the message truncated to that depth. For a
      snapshot these are its top levels. For a delta they are all removals, plus the entries whose
      price is within that depth once the whole delta is applied.

    For each depth in ``hashed``, ``hash_<depth>`` is a 64-bit hash of that many top levels of both sides
    after the message, so books can be compared without outputting their levels.

    With ``notionals``, ``bids_fills`` and ``asks_fills`` also hold a simulated market order for each size.
    The order consumes the side's positively priced levels, at any depth, until the sum of price times
    amount reaches its notional. Each entry has the ``unspent`` notional and the ``amount`` filled.

    Pass ``marks``, the output of ``compute_message_bounds`` for each of the ``slices``, to avoid a scan.
    """
    max_depth = max(top, shown, *hashed)
    if min(top, shown, *hashed) < 0 or not max_depth:
        raise ValueError("ask for a positive number of top, shown or hashed levels")
    slices = slices or slice_messages(messages)
    passthrough_cols = list(dict.fromkeys(["msg_no", *INSTRUMENT, *keep]))
    input_cols = dict.fromkeys([*passthrough_cols, "is_snapshot", "bids", "asks"])
    should_emit = F.expr(f"({only}) and msg_no != {OPENING_MSG_NO} as is_wanted")
    sliced = slices.label(messages.select(*input_cols, should_emit))
    if slices.cuts:
        bounds = None if marks is None else marks.filter(slices.is_cut)
        opening_books = _build_opening_books(
            sliced.filter(slices.is_cut), max_depth, max(notionals, default=0), bounds
        )
        sliced = union_all([sliced, opening_books])

    views = [("", top), ("_before", top and before), ("_shown", shown)]
    level_fields = {
        side + suffix: LEVELS_TYPE
        for suffix, enabled in views
        if enabled
        for side in ("bids", "asks")
    }
    fill_fields = {
        f"{side}_fills": _FILLS_TYPE for side in ("bids", "asks") if len(notionals)
    }
    hash_fields = {f"hash_{depth}": "bigint" for depth in hashed}
    schema = {
        **dict(messages.select(*passthrough_cols).dtypes),
        **level_fields,
        **fill_fields,
        **hash_fields,
    }
    options = {
        "top": top,
        "shown": shown,
        "hashed": hashed,
        "notionals": [float(notional) for notional in notionals],
    }
    kernel = partial(
        fold_books,
        groups=slices.groups,
        columns=list(schema),
        opening_no=OPENING_MSG_NO,
        **options,
    )
    # Opening-book rows share one msg_no. Sorting the worst level first makes each insert an append.
    worst_level_first = F.expr("coalesce(get(bids, 0).price, -get(asks, 0).price)")
    return slices.arrange(sliced, worst_level_first).mapInArrow(kernel, to_ddl(schema))


def _build_opening_books(
    sliced: DataFrame, depth: int, max_notional: float, marks: DataFrame | None
) -> DataFrame:
    """Build each slice's opening book, pruned to the levels that can reach the top ``depth`` during the slice.

    Keeps the levels that the slice updates, plus the top ``depth`` unchanged levels, or more if needed to
    cover ``max_notional``. Unchanged levels are selected per dyadic range of slices in which they rest,
    and only then exploded to individual slices. A slice belongs to one range of each length, so a task's
    book size is bounded by its own messages, and a deep level takes only a few rows however long it rests.
    """
    first = F.col(SLICE_COL) + 1
    last = F.col("stands_through") + 1
    is_changed = F.col("next_change").eqNullSafe(last)
    resting_ranges = _split_dyadic_ranges(
        first, F.when(is_changed, last).otherwise(last + 1)
    )
    ranges = F.array_compact(
        F.array_append(resting_ranges, F.when(is_changed, _range_struct(last, last)))
    )
    levels = compute_resting_levels(sliced, SLICE_COL, marks).withColumn(
        "span", F.explode(ranges)
    )

    changed_level_key = F.expr("if(next_change = span.first, price, null)")
    side_window = Window.partitionBy(
        "span", *INSTRUMENT, "side", changed_level_key
    ).orderBy(best_price_sort_key())
    is_required = F.row_number().over(side_window) <= depth
    if max_notional:
        preceding_window = side_window.rowsBetween(Window.unboundedPreceding, -1)
        is_required |= (
            F.expr("sum(greatest(price * amount, 0))").over(preceding_window)
            <= max_notional
        )
    pruned = levels.withColumn("is_in_reach", is_required).filter("is_in_reach")
    return to_opening_messages(
        pruned.withColumn(SLICE_COL, F.explode(F.sequence("span.first", "span.last"))),
        SLICE_COL,
    )


def _split_dyadic_ranges(start: Column, end: Column) -> Column:
    """Split ``[start, end)`` into the fewest dyadic ranges. The returned array also contains nulls.

    A dyadic range has a power-of-two length and starts at a multiple of that length.
    """

    def build_edge_ranges(exponent: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1), exponent)
        low = start + F.pmod(-start, length)
        high = end - F.pmod(end, length)
        # A range is needed only at an edge that ranges of twice its length cannot cover.
        return F.array(
            F.when(
                (low < high) & (low.bitwiseAND(length) != 0),
                _range_struct(low, low + length - 1),
            ),
            F.when(
                (low < high) & (high.bitwiseAND(length) != 0),
                _range_struct(high - length, high - 1),
            ),
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1), build_edge_ranges
        )
    )


def _range_struct(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
