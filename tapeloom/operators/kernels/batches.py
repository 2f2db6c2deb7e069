"""Helpers for iterating over a partition whose rows are sorted by group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def with_group_starts(
    batches: Batches, groups: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of the rows that start a new group."""
    last_group = None
    for batch in filter(len, batches):
        group_starts = np.zeros(len(batch), dtype=bool)
        for name in groups:
            codes = (
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            group_starts[1:] |= codes[1:] != codes[:-1]
        group_starts[0] = last_group != [batch[name][0].as_py() for name in groups]
        last_group = [batch[name][-1].as_py() for name in groups]
        yield batch, group_starts


def to_bool_mask(flags: pa.Array) -> np.ndarray:
    """Convert a boolean Arrow array to a NumPy mask, treating null as false."""
    return flags.fill_null(False).to_numpy(zero_copy_only=False)
