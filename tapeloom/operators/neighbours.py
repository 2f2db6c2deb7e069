"""Window operations with a short, time-bounded lookback or lookahead.

Rows are partitioned into time blocks, and rows near a boundary are replicated to the adjacent block.
Each block is then self-contained, so one shuffle suffices and no task has to process an entire key.
Callers first reduce their input to one row per timestamp, so a block's duration bounds its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.config import STALE_AFTER
from tapeloom.functions.times import floor_div, micros_between

BLOCK_COL = "_block"
IS_OWN_COL = "_is_own"

# Block width as a multiple of lookback plus lookahead, so about one row in twelve is replicated.
BLOCK_SIZE_FACTOR = 12


def build_overlapping_blocks(
    rows: DataFrame, keys: Sequence[str], time: str, *, back: int = 0, ahead: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Replicate each row to every block whose range, extended by ``back`` and ``ahead``, includes it.

    Returns the replicated rows and a window partitioned by block and key. After applying the window,
    filter on ``IS_OWN_COL``. Block IDs are offset by a hash of the key, so sorts can skip key comparisons.
    """
    width = BLOCK_SIZE_FACTOR * (back + ahead)
    micros = F.unix_micros(time)
    block_ids = F.sequence(
        floor_div(micros - ahead, width), floor_div(micros + back, width)
    )
    block_cols = {
        IS_OWN_COL: F.col(BLOCK_COL) == floor_div(micros, width),
        BLOCK_COL: F.col(BLOCK_COL) + F.shiftright(F.xxhash64(*keys), 2),
    }
    replicated = rows.withColumn(BLOCK_COL, F.explode(block_ids)).withColumns(
        block_cols
    )
    return replicated, Window.partitionBy(BLOCK_COL, *keys)


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    previous: bool = False,
    following: bool = False,
    within: int = STALE_AFTER,
) -> DataFrame:
    """Add the adjacent rows with the same key as ``previous`` and ``following`` structs, as requested.

    ``order_cols`` must start with a timestamp and be unique within a key. A struct is null unless
    that neighbour is less than ``within`` away. Rows with a null timestamp are dropped.
    """
    time = order_cols[0]
    bounds = {"back": within if previous else 0, "ahead": within if following else 0}
    blocks, block_window = build_overlapping_blocks(rows, keys, time, **bounds)
    window = block_window.orderBy(*order_cols)
    row_struct = F.struct(*[name for name in rows.columns if name not in keys])
    offset_fns = {
        "previous": F.lag if previous else None,
        "following": F.lead if following else None,
    }
    neighbours = {
        name: offset_fn(row_struct).over(window)
        for name, offset_fn in offset_fns.items()
        if offset_fn
    }
    in_range = {
        name: F.when(
            F.abs(micros_between(time, f"{name}.{time}")) < within, F.col(name)
        )
        for name in neighbours
    }
    return (
        blocks.withColumns(neighbours)
        .filter(IS_OWN_COL)
        .withColumns(in_range)
        .drop(BLOCK_COL, IS_OWN_COL)
    )
