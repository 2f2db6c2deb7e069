"""Per-key rate limiting: keep a row only if enough time has passed since the last kept row.

Unlike a tumbling window, each kept row determines when the next is due, so a key's history has a
sequential dependency. To split hot keys into slices anyway, each slice first computes its exit state
for every possible entry state. A short sequential pass over these transitions gives each slice's
initial due time, and then all slices are throttled in parallel.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.kernels.rate_limit import (
    follow_routes,
    keep_spaced,
    slice_routes,
)
from tapeloom.operators.slices import SLICE_COL, Slices, before
from tapeloom.runtime import materialize


def throttle(
    df: DataFrame, slices: Slices, time: str, interval: int, *, arranged: bool = False
) -> DataFrame:
    """Keep each key's first row and every row at least ``interval`` microseconds after the last kept one.

    Rows are processed in the sort order of ``slices``, in which ``time`` need not be monotonic. Set
    ``arranged`` to skip the shuffle if they are already partitioned and sorted as by ``slices.arrange``,
    as replay output is. If any key is split, ``df`` is read three times, so materialize it first if it
    is expensive to compute.
    """
    if interval <= 0:
        raise ValueError("the interval must be positive")
    timestamped_df = df.withColumn("_moment", F.unix_micros(time)).filter(
        "_moment is not null"
    )
    sliced_df = (
        slices.label(timestamped_df)
        if arranged
        else slices.arrange(slices.label(timestamped_df))
    )
    if slices.cuts:
        # The optimizer eliminates a sort that only feeds a join, so materialize to preserve the order.
        sliced_df = sliced_df if arranged else materialize(sliced_df)
        with_due_df = slices.attach(
            sliced_df, _compute_due_times(sliced_df, slices, interval), "_start"
        )
        sliced_df = with_due_df.filter(
            ~slices.is_cut | F.expr("_moment >= _start.due")
        ).drop("_start")
    throttle_partition = partial(
        keep_spaced, groups=slices.groups, time="_moment", interval=interval
    )
    return sliced_df.mapInArrow(throttle_partition, sliced_df.schema).drop(
        SLICE_COL, "_moment"
    )


def _compute_due_times(arranged: DataFrame, slices: Slices, interval: int) -> DataFrame:
    """Return the initial due time for each slice of a split key, omitting slices that keep no rows."""
    group_cols = slices.groups
    timestamps_df = arranged.filter(slices.is_cut).select(
        *group_cols, F.col("_moment").alias("moment")
    )
    preceding_max_df = slices.carries(timestamps_df, floor=before(F.max, "moment"))
    candidates_df = (
        slices.attach(timestamps_df, preceding_max_df, "earlier")
        .select(*timestamps_df.columns, "earlier.floor")
        .filter("floor is null or moment > floor")
    )
    group_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in timestamps_df.select(*group_cols).dtypes
    )
    kernel_kwargs = {"groups": group_cols, "interval": interval}
    transitions_df = candidates_df.mapInArrow(
        partial(slice_routes, **kernel_kwargs),
        f"{group_schema}, entry bigint, exit bigint",
    )
    sorted_df = transitions_df.repartition(*slices.keys).sortWithinPartitions(
        *slices.keys, SLICE_COL, "entry"
    )
    return sorted_df.mapInArrow(
        partial(follow_routes, **kernel_kwargs), f"{group_schema}, due bigint"
    )
