"""Append-only, merge-on-read live tables whose write cost scales with the batch size.

Each batch appends partial results, such as its trades' contribution to a bar, and readers merge them.
Merged results can be merged again, so the partitions being written are periodically compacted to
their merged rows. The stream is stateless and accepts arbitrarily late data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tapeloom.runtime import materialize
from tapeloom.sources.table import Load, Table
from tapeloom.streaming.runner import MicroBatch

COMPACT_EVERY_SETTING = "spark.tapeloom.live.compactEvery"
DEFAULT_COMPACT_EVERY = 100


@dataclass(frozen=True)
class ChangeLog:
    """A table of partial results. ``keys`` are unique within a batch; ``merge`` must be associative and commutative."""

    table: Table
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def add(self, batch: MicroBatch, partials: DataFrame) -> None:
        """Merge a batch's partial results and append them exactly once."""
        merged_df = materialize(self.merge(partials))
        compact_every = int(
            batch.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
        )
        is_compaction_due = batch.number % compact_every == compact_every - 1
        partitions = (
            self.table.partitions_of(merged_df)
            if is_compaction_due or batch.load.is_retry
            else []
        )
        is_retry = batch.load.is_retry and any(
            self.table.files_of(batch.load, partition) for partition in partitions
        )
        # A retry identifies its previously written rows by file name, so it must not compact those files.
        if is_compaction_due and not is_retry:
            self.table.recover()
            self.table.rewrite_partitions(
                self.merge(self.table.read_partitions(partitions))
            )
        self.table.append(merged_df, Load(batch.load.name, is_retry), self.keys)

    def read(self) -> DataFrame:
        """Return the current results by merging the stored partial results."""
        return self.merge(self.table.read())


def make_merge_fn(
    keys: Sequence[str], **agg_fns: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that groups by ``keys`` and aggregates each named column, e.g. with ``F.sum`` or ``F.max``."""
    return lambda df: df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
