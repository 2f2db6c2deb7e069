"""Distributed best-fit packing of token pieces into training sequences, in bulk-synchronous iterations.

Sequential best-fit-decreasing assigns the longest pending piece to the smallest gap that fits it. Each
iteration makes all of these assignments in parallel:

1. Pending pieces and the gaps in open sequences are range-sorted by size and ranked within each size.
2. In descending size order, a gap pushes a *slot* onto a stack and a piece pops the top slot, which
   belongs to the smallest free gap that fits. The stack height at each row is derived from its rank and
   the row counts per size. Equal-sized pieces therefore get different heights and never contend.
3. Each piece is matched to the preceding slot at the same height. Heights are matched independently,
   and each has at most one slot and one piece per size.
4. Gaps shrink by the lengths assigned to them, and unmatched pieces carry over to the next iteration.

A gap has one slot for each time the longest pending piece fits into it, so many short pieces can be
placed per iteration. New sequences are opened only when a lower bound shows they are required. The
number of iterations depends on the length distribution, not on the number of pieces.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.frames import attach, nested_literal, unique_column_name
from tapeloom.llm.ranking import rank_in_groups
from tapeloom.llm.scratch import ScratchDir
from tapeloom.runtime import union_all

# Row kinds in the packing state. Gaps sort before pieces of the same size.
_GAP, _WAITING, _PLACED = 0, 1, 2


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` based on its ``length``.

    Sequences are filled contiguously from offset 0 and never exceed ``capacity``. Pieces of equal length,
    including duplicate rows, are packed separately in input order. Pieces whose length is null or
    outside 1 to ``capacity`` cannot be placed and get nulls.
    """
    spark = pieces.sparkSession
    scratch = ScratchDir(spark, "packing")
    row_id_col = unique_column_name(pieces, "row_no")
    indexed = scratch.table(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    piece_sizes = indexed.select(
        F.col(row_id_col).alias("key"), F.col("length").cast("long").alias("size")
    )

    state = _initialize_packing_state(
        piece_sizes.filter(F.col("size").between(1, capacity)), capacity
    )
    placed_dfs = []
    n_opened = 0
    while True:
        ranking = rank_in_groups(
            state, ["kind", "size"], ["key", "sequence_id"], scratch
        )
        placed_dfs.append(ranking.table.filter(F.col("kind") == _PLACED))
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in ranking.sizes.filter(
            F.col("kind") != _PLACED
        ).collect():
            counts[kind, size] = count
        gap_counts, pending_counts = counts
        if not pending_counts.any():
            break

        n_new_sequences = _estimate_min_new_sequences(gap_counts, pending_counts)
        new_gaps = spark.range(n_new_sequences).select(
            F.lit(_GAP).alias("kind"),
            F.lit(capacity).cast("long").alias("size"),
            (2 * (n_opened + F.col("id")) + 1).alias("sequence_id"),
            (int(gap_counts[capacity]) + F.col("id")).alias("rank"),
        )
        gap_counts[capacity] += n_new_sequences
        n_opened += n_new_sequences
        active = union_all([ranking.rows.filter(F.col("kind") != _PLACED), new_gaps])
        state = _update_gaps(
            _match_pieces_to_gaps(active, gap_counts, pending_counts), capacity
        )

    assignments = union_all(placed_dfs).select("key", "sequence_id", "offset")
    return attach(indexed, assignments, F.col(row_id_col)).drop(row_id_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences from packed pieces, with concatenated ``ids`` and piece offsets in ``starts``."""
    grouped = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    return grouped.select(
        "sequence_id", "length", F.col("parts.offset").alias("starts"), ids.alias("ids")
    )


def _initialize_packing_state(piece_sizes: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence with an even id for each piece over half the capacity, since no two fit together."""
    large_pieces = piece_sizes.filter(2 * F.col("size") > capacity).withColumn(
        "sequence_id", 2 * F.col("key")
    )
    gaps = large_pieces.select(
        "sequence_id", (capacity - F.col("size")).alias("size")
    ).filter(F.col("size") > 0)
    return union_all(
        [
            large_pieces.withColumns(
                {"kind": F.lit(_PLACED), "offset": F.lit(0).cast("long")}
            ),
            gaps.withColumn("kind", F.lit(_GAP)),
            piece_sizes.filter(2 * F.col("size") <= capacity).withColumn(
                "kind", F.lit(_WAITING)
            ),
        ]
    )


def _estimate_min_new_sequences(
    gap_counts: np.ndarray, pending_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of new sequences, given gap and piece counts by size.

    For each length, the pieces at least that long must fit the gaps at least that long, both in tokens
    and in whole multiples of the length. The bound is positive whenever the longest piece fits no gap.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    surplus = pending_counts - gap_counts
    lower_bound = 0
    for length in np.flatnonzero(pending_counts):
        tokens = surplus[length:] @ sizes[length:]
        multiples = surplus @ (sizes // length)
        lower_bound = max(
            lower_bound, -(-tokens // capacity), -(-multiples // (capacity // length))
        )
    return int(lower_bound)


def _match_pieces_to_gaps(
    ranked: DataFrame, gap_counts: np.ndarray, pending_counts: np.ndarray
) -> DataFrame:
    """Return all gaps and pending pieces, with the ``sequence_id`` and ``room`` of each piece's matched gap, if any."""
    slots_per_gap = np.maximum(
        np.arange(len(gap_counts)) // np.flatnonzero(pending_counts)[-1], 1
    )
    heights_after_size = np.cumsum((gap_counts * slots_per_gap - pending_counts)[::-1])[
        ::-1
    ]
    peak_heights = heights_after_size + pending_counts

    size = F.col("size").cast("int")
    rank = F.col("rank")
    is_gap = F.col("kind") == _GAP
    n_slots = F.when(
        is_gap, nested_literal(slots_per_gap.tolist(), "array<long>")[size]
    ).otherwise(1)
    # For each size, slots and pieces both count down from the stack height between the pushes and the pops.
    height = (
        nested_literal(peak_heights.tolist(), "array<long>")[size]
        - rank * n_slots
        - F.col("seat")
    )
    stacked = ranked.withColumn(
        "seat", F.explode(F.sequence(F.lit(0), n_slots - 1))
    ).withColumn("height", height)

    gap = F.when(is_gap, F.struct("sequence_id", F.col("size").alias("room")))
    best_fit_gap = F.lag(gap).over(
        Window.partitionBy("height").orderBy(F.desc("size"), "kind")
    )
    matched = stacked.withColumn("gap", F.coalesce(gap, best_fit_gap))
    return matched.filter(F.col("seat") == 0).select("kind", "size", "key", "gap.*")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each gap's matched pieces and subtract their lengths from the gap."""
    is_gap = F.col("kind") == _GAP
    is_assigned = F.col("sequence_id").isNotNull()
    # Each unmatched piece gets its own window partition. Within a sequence, the gap sorts last.
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(~is_assigned, F.col("key"))
    ).orderBy(F.desc("kind"), "key")
    filled = matched.withColumn(
        "taken", F.sum(F.when(is_gap, 0).otherwise(F.col("size"))).over(sequence_window)
    )
    return filled.select(
        F.when(is_gap, _GAP)
        .when(is_assigned, _PLACED)
        .otherwise(_WAITING)
        .alias("kind"),
        F.when(is_gap, F.col("room") - F.col("taken"))
        .otherwise(F.col("size"))
        .alias("size"),
        "key",
        "sequence_id",
        F.when(
            ~is_gap, capacity - F.col("room") + F.col("taken") - filled["size"]
        ).alias("offset"),
    ).filter(F.col("size") > 0)
