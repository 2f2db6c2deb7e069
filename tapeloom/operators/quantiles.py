"""Compute exact percentiles of integers from value counts instead of sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.slices import Slices, agg_following, agg_through_current
from tapeloom.runtime import materialize


def build_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    weight: str = "1",
    all_history: bool = False,
) -> DataFrame:
    """Build a cumulative histogram with one row per key and distinct value.

    ``occurrences`` is the value's count, ``rank`` the cumulative count and ``total`` the key's count,
    all weighted by ``weight``. A key that covers one minute has few distinct values; set
    ``all_history`` when cardinality is unbounded to split the histogram into slices.
    """
    counts = df.groupBy(*keys, value_col).agg(F.expr(f"sum({weight}) as occurrences"))
    if all_history:
        counts = materialize(counts)
    slices = (
        Slices.balanced(counts, keys, [value_col])
        if all_history
        else Slices(keys, [value_col])
    )
    ranked = slices.running(
        counts,
        rank=agg_through_current(F.sum, "occurrences"),
        above=agg_following(F.sum, "occurrences"),
    )
    return ranked.withColumn("total", F.expr("rank + coalesce(above, 0)")).drop("above")


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(percent * total / 100)."""
    return F.expr(f"min(if(100 * rank >= {percent} * total, {value_col}, null))")
