"""Apply a rate limit within a slice and propagate its state across slices."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa

from tapeloom.operators.kernels.batches import Batches, with_group_starts


def keep_spaced(
    batches: Batches, *, groups: Sequence[str], time: str, interval: int
) -> Batches:
    """Keep each group's first row, then each row at least ``interval`` after the last kept row."""
    next_allowed = 0
    for batch, group_starts in with_group_starts(batches, groups):
        kept_indices = []
        for index, (timestamp, is_first) in enumerate(
            zip(batch[time].to_numpy().tolist(), group_starts.tolist())
        ):
            if is_first or timestamp >= next_allowed:
                kept_indices.append(index)
                next_allowed = timestamp + interval
        yield batch.take(pa.array(kept_indices, pa.int64()))


def slice_routes(batches: Batches, *, groups: Sequence[str], interval: int) -> Batches:
    """Map each candidate first kept timestamp of a slice (``entry``) to the resulting last one (``exit``).

    Rows arrive in order, slice by slice, with ``moment`` above ``floor``, the maximum timestamp of the key's
    earlier slices. Only a row that raises the running maximum can be kept, and the rate limit expires at most
    ``interval`` after the floor. Candidates are therefore few, and no other rows are retained across batches.
    Consecutive entries with the same exit are collapsed into the last one.
    """
    for chunks in _split_by_group(batches, groups):
        first_chunk = next(chunks)
        floor = first_chunk["floor"][0].as_py()
        latest_due = (
            first_chunk["moment"][0].as_py() if floor is None else floor + interval
        )
        max_seen = np.iinfo(np.int64).min
        entries = np.empty(0, np.int64)
        exits = np.empty(0, np.int64)
        for chunk in chain([first_chunk], chunks):
            maxima = np.unique(np.maximum.accumulate(chunk["moment"].to_numpy()))
            maxima = maxima[maxima > max_seen]
            if len(maxima):
                new_entries = maxima[
                    : (
                        np.searchsorted(maxima, latest_due) + 1
                        if max_seen < latest_due
                        else 0
                    )
                ]
                entries = np.append(entries, new_entries)
                exits = _advance_last_kept(
                    np.append(exits, new_entries), maxima, interval
                )
                max_seen = maxima[-1]
        is_run_end = np.append(exits[1:] != exits[:-1], True)
        group_keys = first_chunk.select(groups).take(
            np.zeros(is_run_end.sum(), np.int64)
        )
        yield pa.record_batch(
            [*group_keys.columns, entries[is_run_end], exits[is_run_end]],
            [*groups, "entry", "exit"],
        )


def follow_routes(batches: Batches, *, groups: Sequence[str], interval: int) -> Batches:
    """Compute ``due``, the earliest time a row can be kept in each slice, omitting slices that keep no rows.

    Routes must be sorted by key, slice (the first column in ``groups``) and entry.
    """
    next_allowed = resolved_slice = None
    for batch, group_starts in with_group_starts(batches, groups[1:]):
        selected_indices, due_times = [], []
        columns = (batch[name].to_pylist() for name in (groups[0], "entry", "exit"))
        for index, (is_first, slice_id, entry, last_kept) in enumerate(
            zip(group_starts.tolist(), *columns)
        ):
            if is_first:
                next_allowed = np.iinfo(np.int64).min
                resolved_slice = None
            if slice_id != resolved_slice and entry >= next_allowed:
                selected_indices.append(index)
                due_times.append(next_allowed)
                next_allowed = last_kept + interval
                resolved_slice = slice_id
        yield batch.select(groups).take(
            pa.array(selected_indices, pa.int64())
        ).append_column("due", pa.array(due_times, pa.int64()))


def _advance_last_kept(
    last_kept: np.ndarray, timestamps: np.ndarray, interval: int
) -> np.ndarray:
    """Rate-limit ``timestamps`` starting from each value in ``last_kept`` and return the final kept timestamps."""
    # Each timestamp points to the next one kept, or to itself. Pointer jumping finds the end of each chain.
    jumps = np.searchsorted(timestamps, timestamps + interval)
    jumps = np.where(jumps < len(timestamps), jumps, np.arange(len(timestamps)))
    while not np.array_equal(doubled := jumps[jumps], jumps):
        jumps = doubled
    next_indices = np.searchsorted(timestamps, last_kept + interval)
    return np.where(
        next_indices < len(timestamps),
        timestamps[jumps.take(next_indices, mode="clip")],
        last_kept,
    )


def _split_by_group(batches: Batches, groups: Sequence[str]) -> Iterator[Batches]:
    """Split batches at group boundaries, yielding one iterator of chunks per group."""

    def iter_group_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch, group_starts in with_group_starts(batches, groups):
            for start, end in pairwise(
                sorted({0, *np.flatnonzero(group_starts).tolist(), len(batch)})
            ):
                group_id += int(group_starts[start])
                yield group_id, batch.slice(start, end - start)

    for _, chunks in groupby(iter_group_chunks(), key=lambda pair: pair[0]):
        yield (chunk for _, chunk in chunks)
