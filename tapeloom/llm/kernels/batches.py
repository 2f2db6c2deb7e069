"""Split Arrow batches by byte size, since row count is a poor estimate of memory usage for text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold one row plus at most ``SLICE_BYTES`` of ``column`` data."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
