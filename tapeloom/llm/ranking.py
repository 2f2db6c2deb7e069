"""Consecutive row numbering within groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.scratch import ScratchDir

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Ranking:
    """The sorted ``table``, its ``rows`` with a zero-based ``rank``, and the group ``sizes`` in a ``count`` column."""

    table: DataFrame
    rows: DataFrame
    sizes: DataFrame


def rank_in_groups(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str], scratch: ScratchDir
) -> Ranking:
    """Range-sort ``df`` and number the rows within each group, which may span any number of partitions.

    ``groups`` must be non-null, low-cardinality columns, such as a shard id: one row per partition and
    one per group are broadcast. ``order_by`` should be unique, since tied rows share a partition.
    """
    sorted_df = df.repartitionByRange(*groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    indexed = scratch.table(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", F.shiftright("_position", _ROW_BITS))

    partition_stats = indexed.groupBy(*groups, "_partition").agg(
        F.min("_position").alias("first"), F.count("*").alias("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*groups).orderBy("_partition")
    ) - F.col("count")
    offsets = partition_stats.select(
        *groups, "_partition", (preceding_count - F.col("first")).alias("_shift")
    )
    ranked = indexed.join(F.broadcast(offsets), [*groups, "_partition"])
    return Ranking(
        table=indexed.select(*df.columns),
        rows=ranked.select(
            *df.columns, (F.col("_position") + F.col("_shift")).alias("rank")
        ),
        sizes=indexed.groupBy(*groups).count(),
    )
