"""Skew-resistant ordered window operations per key.

``Window.partitionBy(instrument)`` sorts all rows of a hot instrument in a single task. This module
range-partitions each key's rows into contiguous slices and runs the window per slice. Contributions
from other slices are merged in from one partial aggregate row per slice, so the result matches that
of the plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapeloom.functions.json_fields import serialize_json_object

SLICE_COL = "_slice"

# Sources add this column to distinguish exact duplicates, so a slice boundary can fall between them.
COPY_NO_COL = "_copy_no"

# Approximate minimum number of rows per slice.
MIN_ROWS_SETTING = "spark.tapeloom.slices.minRows"
DEFAULT_MIN_ROWS = 25_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 64

# Caps the boundaries collected to the driver and the per-slice aggregates that are broadcast.
MAX_BOUNDARIES = 2**16


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over each row's preceding or following rows."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    backward: bool
    inclusive: bool = False
    is_adjacent_row: bool = False

    def within(self, groups: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the partial aggregate within the row's own slice."""
        if self.is_adjacent_row:
            offset_fn = F.lag if self.backward else F.lead
            return offset_fn(self.value).over(
                Window.partitionBy(*groups).orderBy(*order_cols)
            )
        return self.aggregate(self.value).over(
            self.frame(groups, order_cols, self.inclusive)
        )

    def frame(
        self, groups: Sequence[str], order_cols: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Build an expanding window frame, since Spark evaluates shrinking frames in quadratic time."""
        ordering = [
            F.asc(name) if self.backward else F.desc(name) for name in order_cols
        ]
        window = Window.partitionBy(*groups).orderBy(*ordering)
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    def merge(self, local_agg: Column, carry_agg: Column) -> Column:
        """Merge two partial aggregates, either of which may be null if it covers no rows."""
        if self.aggregate is F.sum:
            return F.coalesce(carry_agg + local_agg, carry_agg, local_agg)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](local_agg, carry_agg)


def before(aggregate: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over all preceding rows of the key."""
    return RunningAggregate(aggregate, value, backward=True)


def agg_through_current(aggregate: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over all preceding rows of the key and the current row."""
    return RunningAggregate(aggregate, value, backward=True, inclusive=True)


def agg_following(aggregate: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over all following rows of the key."""
    return RunningAggregate(aggregate, value, backward=False)


def agg_from_current(aggregate: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the current row and all following rows of the key."""
    return RunningAggregate(aggregate, value, backward=False, inclusive=True)


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Get the key's previous row as a struct of ``columns``, which must start with the sort columns."""
    return RunningAggregate(
        F.max, F.struct(*columns), backward=True, is_adjacent_row=True
    )


def next_row(*columns: Column | str) -> RunningAggregate:
    """Get the key's next row as a struct of ``columns``, which must start with the sort columns."""
    return RunningAggregate(
        F.min, F.struct(*columns), backward=False, is_adjacent_row=True
    )


def duplicate_tiebreaker(rows: DataFrame) -> Column:
    """Return the source's tiebreaker column for duplicate rows, or a constant if it has none."""
    return (
        F.col(COPY_NO_COL) if COPY_NO_COL in rows.columns else F.lit(0).cast("bigint")
    ).alias(COPY_NO_COL)


class SliceBoundary(NamedTuple):
    """A slice's lower bound: the key hash, and a JSON object of that hash and the sort columns."""

    key_hash: int
    position: str


@dataclass(frozen=True)
class Slices:
    """A range partitioner that splits each key's rows, sorted by ``order``, into contiguous slices.

    Slice assignment is a pure function of the row, so it is stable across task retries and repeated
    scans. Any boundaries give correct results for any data with these columns; they only affect load
    balance. Without ``cuts``, each key is a single slice, which suits keys known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SliceBoundary] = ()

    @classmethod
    def balanced(
        cls, rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Slices":
        """Build a partitioner that splits the hot keys in ``rows``. Samples the input eagerly."""
        return cls(
            key_cols,
            order_cols,
            _sample_boundaries(
                rows,
                _position(key_cols, order_cols),
                F.xxhash64(*order_cols, *key_cols),
            ),
        )

    @property
    def is_cut(self) -> Column:
        """Whether a row's key is split into multiple slices."""
        hashes = ", ".join(
            f"{value}L"
            for value in sorted({boundary.key_hash for boundary in self.cuts})
        )
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) in ({hashes})" if hashes else "false"
        )

    @property
    def groups(self) -> list[str]:
        """The columns that identify a slice in the output of ``label``."""
        return [SLICE_COL, *self.keys]

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a slice ID column, offset by the key's hash so that sorts can skip comparing keys."""
        slice_id = F.shiftright(F.xxhash64(*self.keys), 2)
        if self.cuts:
            position = _position(self.keys, self.order)
            boundaries_json = F.lit(
                f"[{','.join(boundary.position for boundary in self.cuts)}]"
            )
            boundaries = F.from_json(
                boundaries_json, ArrayType(rows.select(position).schema[0].dataType)
            )
            slice_id += F.when(
                self.is_cut, _bisect_right(boundaries, len(self.cuts), position)
            ).otherwise(0)
        return rows.withColumn(SLICE_COL, slice_id)

    def arrange(self, sliced_df: DataFrame, *tiebreakers: Column) -> DataFrame:
        """Repartition by slice and sort within partitions, for functions that iterate over partitions."""
        partitioned_df = sliced_df.repartition(*self.groups)
        return partitioned_df.sortWithinPartitions(
            *self.groups, *self.order, *tiebreakers
        )

    def carries(self, sliced_df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Return one row per slice of a split key, aggregating its preceding or following slices."""
        partial_aggs_df = (
            sliced_df.filter(self.is_cut)
            .groupBy(*self.groups)
            .agg(
                *[
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                ]
            )
        )
        return partial_aggs_df.withColumns(
            {
                name: spec.aggregate(name).over(
                    spec.frame(self.keys, [SLICE_COL], inclusive=False)
                )
                for name, spec in columns.items()
            }
        )

    def attach(
        self, sliced_df: DataFrame, per_slice_df: DataFrame, struct_col: str
    ) -> DataFrame:
        """Left join each slice's row from ``per_slice_df`` as a struct named ``struct_col``.

        There is one row per slice of a split key, so at most ``2 * MAX_BOUNDARIES`` rows are broadcast.
        """
        lookup_df = per_slice_df.select(F.struct("*").alias(struct_col))
        join_condition = " and ".join(
            f"{column} <=> {struct_col}.{column}" for column in self.groups
        )
        return sliced_df.join(F.broadcast(lookup_df), F.expr(join_condition), "left")

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over each key's full history.

        To get the latest row matching a condition, use ``F.max`` of a struct that starts with the
        sort columns and is null for non-matching rows.
        """
        return self.running_in_steps(rows, columns)

    def running_in_steps(
        self, rows: DataFrame, *steps: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Like ``running``, but aggregates may depend on earlier steps. All steps share one shuffle."""
        sliced_df = self.label(rows)
        for columns in steps:
            step_df = sliced_df.withColumns(
                {
                    name: spec.within(self.groups, self.order)
                    for name, spec in columns.items()
                }
            )
            if self.cuts:
                merged_cols = {
                    name: spec.merge(F.col(name), F.col(f"_carried.{name}"))
                    for name, spec in columns.items()
                }
                joined_df = self.attach(
                    step_df, self.carries(sliced_df, **columns), "_carried"
                )
                step_df = joined_df.withColumns(merged_cols).drop("_carried")
            sliced_df = step_df
        return sliced_df.drop(SLICE_COL)


def _position(key_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    return F.struct(F.xxhash64(*key_cols).alias("_key_hash"), *order_cols)


def _sample_boundaries(
    rows: DataFrame, position: Column, sample_hash: Column
) -> list[SliceBoundary]:
    """Return up to ``MAX_BOUNDARIES`` ascending boundaries that give slices of roughly equal size.

    Rows are sampled with a filter on ``sample_hash``, which Spark pushes down to the scans, at a rate
    high enough for the minimum slice size. The sample is then hashed into one bucket per target slice,
    and each bucket is capped at one slice's worth of samples. This bounds the sample size at any scale
    without an extra pass to count the rows.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    target_slices = min(
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_BOUNDARIES,
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, min_rows)
    rank_in_bucket = (
        f"row_number() over (partition by pmod(draw, {target_slices}) order by draw)"
    )
    rank_in_key = (
        "row_number() over (partition by position._key_hash order by position)"
    )
    boundaries_df = (
        rows.select(position.alias("position"), sample_hash.alias("draw"))
        .filter(f"draw <= {2**64 * samples_per_slice // min_rows - 2**63 - 1}")
        .selectExpr("position", f"{rank_in_bucket} as place")
        .filter(f"place <= {samples_per_slice}")
        .selectExpr("position", f"{rank_in_key} as place")
        .filter(f"pmod(place, {samples_per_slice}) = 0")
        .select("position._key_hash", "place", serialize_json_object("position"))
    )
    return [
        SliceBoundary(key_hash, position_json)
        for key_hash, _, position_json in sorted(boundaries_df.collect())
    ]


def _bisect_right(boundaries: Column, length: int, value: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search.

    The loop runs in a higher-order function because the optimizer would inline chained steps at
    exponential cost.
    """
    steps = F.lit([2**power for power in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return F.transform(F.array(value), search)[0]
