"""Apply sorted messages to an order book. Prices are stored as ranks, signed so that higher is better."""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from tapeloom.operators.kernels.batches import Batches, to_bool_mask, with_group_starts

SIDE_SIGNS = {"bids": 1.0, "asks": -1.0}

# Fill simulation scans this many levels beyond the previous fill depth, doubling the scan depth as needed.
_SPARE_LEVELS = 16


class Levels(NamedTuple):
    """A batch's per-message level lists, flattened and tagged with the message index."""

    message: np.ndarray
    rank: np.ndarray
    amount: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray, sign: float) -> "Levels":
        """Flatten a list array, dropping entries with a missing price or amount."""
        price, amount = (
            field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
        )
        message_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
        )
        return cls(message_indices, sign * price, amount).take(
            ~np.isnan(price) & ~np.isnan(amount)
        )

    def take(self, selection: np.ndarray) -> "Levels":
        """Select levels by boolean mask or index array."""
        return Levels(*(column[selection] for column in self))

    def to_lists(self, num_messages: int, sign: float) -> pa.ListArray:
        """Convert to a list array with one list per message. Levels must be sorted by message index."""
        offsets = np.searchsorted(self.message, np.arange(num_messages + 1)).astype(
            np.int32
        )
        levels = pa.StructArray.from_arrays(
            [sign * self.rank, self.amount], ["price", "amount"]
        )
        return pa.ListArray.from_arrays(offsets, levels)


class TopLevelVersions(NamedTuple):
    """Successive versions of a side's best levels. Version v is bounds[v]:bounds[v + 1], worst first."""

    bounds: np.ndarray
    rank: np.ndarray
    amount: np.ndarray

    def best(self, versions: np.ndarray, limit: int | np.ndarray) -> Levels:
        """Return the top ``limit`` levels of each message's version, best first."""
        ends = self.bounds[versions + 1]
        sizes = np.minimum(ends - self.bounds[versions], limit)
        indices = np.repeat(ends - 1 + np.cumsum(sizes) - sizes, sizes) - np.arange(
            sizes.sum()
        )
        return Levels(
            np.repeat(np.arange(len(sizes)), sizes),
            self.rank[indices],
            self.amount[indices],
        )

    def cutoff(self, versions: np.ndarray, limit: int) -> np.ndarray:
        """Return the worst rank in each message's top ``limit`` levels. Only valid for non-empty versions."""
        return np.append(self.rank, np.inf)[
            np.maximum(self.bounds[versions], self.bounds[versions + 1] - limit)
        ]

    def hashes(self, versions: np.ndarray, limits: Sequence[int]) -> list[np.ndarray]:
        """Sum the hashes of each message's top levels at each depth in ``limits``, wrapping on overflow."""
        # Adding 0.0 makes -0.0 and 0.0 hash equally. The multiplier distinguishes price from amount.
        level_hashes = hash_array(
            3 * hash_array(self.rank + 0.0) + hash_array(self.amount)
        )
        prefix_sums = np.insert(np.cumsum(level_hashes), 0, 0)
        starts = self.bounds[versions]
        ends = self.bounds[versions + 1]
        return [
            prefix_sums[ends] - prefix_sums[np.maximum(starts, ends - limit)]
            for limit in limits
        ]


class MarketOrderFills:
    """Simulated fills of independent market orders of several sizes against successive versions of a side."""

    def __init__(self, notionals: Sequence[float], sign: float) -> None:
        self._notionals = notionals
        self._largest = max(notionals)
        self._sign = sign
        self._reach = _SPARE_LEVELS
        self._unspent = array("d")
        self._traded = array("d")

    def note(self, ranks: array, amounts: array) -> None:
        """Record a version's fills in one pass over the positively priced levels the largest order reaches."""
        min_start, end = (
            (bisect_right(ranks, 0.0), len(ranks))
            if self._sign > 0
            else (0, bisect_left(ranks, 0.0))
        )
        while True:
            start = max(min_start, end - self._reach)
            price = np.abs(ranks[start:end])[::-1]
            amount = np.frombuffer(amounts[start:end])[::-1]
            cum_notional = memoryview(np.add.accumulate(price * amount))
            if start == min_start or cum_notional[-1] >= self._largest:
                break
            self._reach *= 2
        self._reach = bisect_left(cum_notional, self._largest) + _SPARE_LEVELS

        cum_volume = memoryview(np.add.accumulate(amount))
        for notional in self._notionals:
            swept = bisect_left(cum_notional, notional)
            unspent, traded = (
                (notional - cum_notional[swept - 1], cum_volume[swept - 1])
                if swept
                else (notional, 0.0)
            )
            if swept < len(cum_notional):
                unspent, traded = 0.0, traded + unspent / price[swept]
            self._unspent.append(unspent)
            self._traded.append(traded)

    def to_lists(self, versions: np.ndarray) -> pa.ListArray:
        """Return every order's ``unspent`` notional and filled ``amount`` for each message's version."""
        num_orders = len(self._notionals)
        fields = [
            np.reshape(values, (-1, num_orders))[versions].ravel()
            for values in (self._unspent, self._traded)
        ]
        offsets = num_orders * np.arange(len(versions) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["unspent", "amount"])
        )


def fold_books(
    batches: Batches,
    *,
    groups: Sequence[str],
    columns: Sequence[str],
    opening_no: int,
    top: int,
    shown: int,
    hashed: Sequence[int],
    notionals: Sequence[float],
) -> Batches:
    """Replay each group's messages, yielding ``columns`` for ``is_wanted`` rows with an initialized book."""
    book = {side: (array("d"), array("d")) for side in SIDE_SIGNS}
    has_book = False
    for batch, group_starts in with_group_starts(batches, groups):
        is_snapshot = to_bool_mask(batch["is_snapshot"])
        # An opening snapshot spans multiple rows, which accumulate instead of replacing the book.
        replaces_book = is_snapshot & (batch["msg_no"].to_numpy() != opening_no)
        resets = group_starts | replaces_book
        is_initialized = np.append(has_book, is_snapshot[resets])[np.cumsum(resets)]
        had_book = np.append(has_book, is_initialized[:-1]) & ~group_starts
        has_book = is_initialized[-1]

        output = dict(zip(batch.schema.names, batch.columns))
        side_hashes = {}
        for side, sign in SIDE_SIGNS.items():
            entries = Levels.of_lists(batch[side], sign)
            entries = entries.take(np.lexsort((entries.rank, entries.message)))
            counts = np.bincount(entries.message, minlength=len(batch))
            changes = resets | (counts > 0)
            fills = MarketOrderFills(notionals, sign) if notionals else None
            top_levels = _apply_updates(
                *book[side],
                entries,
                counts[changes],
                resets[changes],
                max(top, shown, *hashed),
                fills,
            )
            versions = np.cumsum(changes)
            if top:
                output[side] = top_levels.best(versions, top).to_lists(len(batch), sign)
            if fills:
                output[f"{side}_fills"] = fills.to_lists(versions)
            if f"{side}_before" in columns:
                output[f"{side}_before"] = top_levels.best(
                    versions - changes, top * had_book
                ).to_lists(len(batch), sign)
            if shown:
                output[f"{side}_shown"] = _select_visible_levels(
                    entries, top_levels, versions, replaces_book, shown
                ).to_lists(len(batch), sign)
            side_hashes[side] = top_levels.hashes(versions, hashed) if hashed else []
        for depth, bid_hashes, ask_hashes in zip(
            hashed, side_hashes["bids"], side_hashes["asks"]
        ):
            output[f"hash_{depth}"] = (hash_array(bid_hashes) + ask_hashes).astype(
                np.int64
            )
        result = pa.record_batch({name: output[name] for name in columns})
        output_mask = is_initialized & to_bool_mask(batch["is_wanted"])
        yield result if output_mask.all() else result.filter(output_mask)


def _apply_updates(
    ranks: array,
    amounts: array,
    entries: Levels,
    counts: np.ndarray,
    resets: np.ndarray,
    depth: int,
    fills: MarketOrderFills | None,
) -> TopLevelVersions:
    """Update a side in place, ``counts`` entries per step, recording top levels and ``fills`` for each version.

    Version 0 is the initial state. The best level sorts last, so the most frequent updates shift the least memory.
    """
    if fills:
        fills.note(ranks, amounts)
    top_ranks = ranks[-depth:]
    top_amounts = amounts[-depth:]
    bounds = [0, len(top_ranks)]
    pending = zip(memoryview(entries.rank), memoryview(entries.amount))
    for count, reset in zip(counts.tolist(), resets.tolist()):
        if reset:
            del ranks[:], amounts[:]
        for rank, amount in islice(pending, count):
            index = bisect_left(ranks, rank)
            if index == len(ranks) or ranks[index] != rank:
                if amount > 0:
                    ranks.insert(index, rank)
                    amounts.insert(index, amount)
            elif amount > 0:
                amounts[index] = amount
            else:
                del ranks[index], amounts[index]
        if fills:
            fills.note(ranks, amounts)
        top_ranks += ranks[-depth:]
        top_amounts += amounts[-depth:]
        bounds.append(len(top_ranks))
    return TopLevelVersions(
        np.array(bounds), np.asarray(top_ranks), np.asarray(top_amounts)
    )


def _select_visible_levels(
    entries: Levels,
    top_levels: TopLevelVersions,
    versions: np.ndarray,
    is_snapshot: np.ndarray,
    limit: int,
) -> Levels:
    """Select each snapshot's top ``limit`` levels, and each delta's removals and updates within that depth.

    A message's entries for one price must be adjacent; the last determines whether the level is resting.
    """
    is_last = (np.diff(entries.message, append=-1) != 0) | (
        np.diff(entries.rank, append=0) != 0
    )
    is_resting = (entries.amount[is_last] > 0)[np.cumsum(is_last) - is_last]
    is_within_depth = (
        entries.rank >= top_levels.cutoff(versions, limit)[entries.message]
    )
    delta_levels = entries.take(
        ~is_snapshot[entries.message]
        & ((entries.amount <= 0) | (is_resting & is_within_depth))
    )
    combined = Levels(
        *map(
            np.concatenate,
            zip(delta_levels, top_levels.best(versions, limit * is_snapshot)),
        )
    )
    return combined.take(np.argsort(combined.message, kind="stable"))
