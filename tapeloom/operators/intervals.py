"""Merge time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import micros_between
from tapeloom.operators.slices import Slices, before, agg_through_current


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    gap: int,
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than ``gap`` apart, summing their weights."""
    aggs = [F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col)]
    slices = Slices.balanced(intervals, keys, [start_col])
    by_start = intervals.groupBy(*keys, start_col).agg(*aggs)
    is_new_interval = F.col("reached").isNull() | (
        micros_between("reached", start_col) >= gap
    )
    grouped = slices.running_in_steps(
        by_start,
        {"reached": before(F.max, end_col)},
        {
            "opened": agg_through_current(
                F.max, F.when(is_new_interval, F.col(start_col))
            )
        },
    )
    return grouped.groupBy(*keys, F.col("opened").alias(start_col)).agg(*aggs)
