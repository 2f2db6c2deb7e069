"""Split texts into overlapping segments so that identical substrings are assigned to the same bucket.

The *minimizer* of a string is its fixed-length substring (k-mer) with the smallest hash (Roberts et al., 2004).
It depends only on the string itself, and adjacent windows usually share the same minimizer.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tapeloom.llm.kernels.batches import slice_batches_by_size

# Hash long texts in chunks of this many start positions to bound memory usage and fit in the CPU cache.
_CHUNK_SIZE = 2**14
_POSITION_BITS = np.uint64(24)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def segment_batches(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """For each (``key``, ``data``), emit one row per run of ``length``-byte windows that share a minimizer.

    ``choices`` is the number of k-mers per window. Each row holds the run's ``start`` and ``n_starts``, the
    minimizer hash as ``bucket``, a ``digest`` of the bytes, and the number of minimizer ``occurrences``.
    """
    column_names = ["start", "n_starts", "bucket", "digest", "occurrences"]
    for batch in slice_batches_by_size(batches, "data"):
        row_indices, segments = [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - length + 1, _CHUNK_SIZE):
                segments.append(
                    _compute_segments(
                        data[offset : offset + _CHUNK_SIZE + length - 1],
                        length,
                        choices,
                    )
                )
                segments[-1][0] += offset
                row_indices += [row_index] * segments[-1].shape[1]
        if segments:
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    **dict(zip(column_names, np.hstack(segments))),
                }
            )


def _compute_segments(data: bytes, length: int, choices: int) -> np.ndarray:
    hashes = (
        _reduce_sliding_windows(
            np.frombuffer(data, np.uint8).astype(np.uint64),
            length - choices + 1,
            _combine_hashes,
        )
        * _HASH_MULTIPLIER
    )
    # Pack the position into the low bits so that each window's minimum also gives its position, leftmost on ties.
    packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _reduce_sliding_windows(packed_hashes, choices, np.minimum)

    change_points = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    )
    buckets = hashes.view(np.int64)[
        minimizers[change_points] & ~(~np.uint64(0) << _POSITION_BITS)
    ]
    # Periodic text repeats the same minimizer indefinitely, so runs are also split every few windows.
    interval_ids = change_points // (2 * choices)
    boundary_indices = np.flatnonzero(
        np.concatenate(
            [
                [True],
                (buckets[1:] != buckets[:-1]) | (interval_ids[1:] != interval_ids[:-1]),
                [True],
            ]
        )
    )
    boundaries = np.append(change_points, len(minimizers))[boundary_indices]
    starts, ends = boundaries[:-1], boundaries[1:]
    digests = [
        xxh3_64_intdigest(data[start : end + length - 1])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    signed_digests = np.array(digests, np.uint64).view(np.int64)
    return np.array(
        [
            starts,
            ends - starts,
            buckets[boundary_indices[:-1]],
            signed_digests,
            boundary_indices[1:] - boundary_indices[:-1],
        ]
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left + np.uint64(1)) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return (mixed + right) * _HASH_MULTIPLIER


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: np.ufunc
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine`` by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width += shift
    return values
