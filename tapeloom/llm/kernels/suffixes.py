"""Two-stage suffix sorting (Itoh and Tanaka, 1999) over one block of text segments.

Suffixes are sorted by their first ``depth`` bytes only, which is enough to find repeated substrings of
that length. Bytes past the end of the block are treated as zero.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Small buckets are sorted together, in blocks of about this many bytes.
BLOCK_BYTES = 2**18
_PAIR_BATCH_SIZE = 2**11
# Runs of a repeated byte are induced one suffix at a time, so the separator keeps them from spanning segments.
_SEPARATOR = b"\x00\x01"


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, sorted by their first ``depth`` bytes."""
    is_s_type = _find_s_type_suffixes(text)
    prefixes = _get_prefix_windows(text, depth)

    # Stage 1: sort the S-type suffixes (those smaller than their successors) within each first-byte bucket.
    sorted_s_type = {}
    for byte, starts in _bucket_by_first_byte(text, np.flatnonzero(is_s_type)):
        keys = pa.Array.from_buffers(
            pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes[starts])]
        )
        sorted_s_type[byte] = starts[pc.array_sort_indices(keys).to_numpy()]

    # Stage 2: scan the buckets in ascending order. If a suffix's predecessor is L-type (larger), put it in
    # the next free slot of the predecessor's bucket, ahead of the S-type suffixes from stage 1.
    induced = [[] for _ in range(256)]
    sorted_chunks = []

    def induce_predecessors(starts: np.ndarray) -> None:
        predecessors = starts[starts > 0] - 1
        for byte, l_type_starts in _bucket_by_first_byte(
            text, predecessors[~is_s_type[predecessors]]
        ):
            induced[byte].append(l_type_starts)

    induce_predecessors(np.array([len(text)]))
    for byte in range(256):
        while induced[byte]:
            sorted_chunks.append(np.concatenate(induced[byte]))
            induced[byte].clear()
            induce_predecessors(sorted_chunks[-1])
        if byte in sorted_s_type:
            sorted_chunks.append(sorted_s_type[byte])
            induce_predecessors(sorted_chunks[-1])
    return np.concatenate(sorted_chunks)


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the next, capped at ``depth``."""
    prefixes = _get_prefix_windows(text, depth)
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(suffix_array) - 1, _PAIR_BATCH_SIZE):
        rows = prefixes[suffix_array[start : start + _PAIR_BATCH_SIZE + 1]]
        mismatches = rows[1:] != rows[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lengths.append(
            np.where(
                mismatches[np.arange(len(first_mismatch)), first_mismatch],
                first_mismatch,
                depth,
            )
        )
    return np.concatenate(lengths)


def find_repeated_runs(
    segments: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive offsets whose ``length``-byte substrings occur more than once.

    Return each run's segment index, first offset within the segment and number of offsets.
    """
    text = np.frombuffer(_SEPARATOR.join([*segments, b""]), np.uint8)
    sizes = np.array([len(segment) + len(_SEPARATOR) for segment in segments])
    ends = np.cumsum(sizes)
    fits_in_segment = np.repeat(ends, sizes) - np.arange(len(text)) >= length + len(
        _SEPARATOR
    )

    suffix_array = build_suffix_array(text, length)
    suffix_array = suffix_array[fits_in_segment[suffix_array]]
    duplicate_indices = np.flatnonzero(
        build_lcp_array(text, suffix_array, length) == length
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array[duplicate_indices]] = is_repeated[
        suffix_array[duplicate_indices + 1]
    ] = True

    offsets = np.flatnonzero(is_repeated)
    seg_ids = np.searchsorted(ends, offsets, side="right")
    run_starts = np.flatnonzero(np.diff(offsets, prepend=-2) > 1)
    return (
        seg_ids[run_starts],
        (offsets - (ends - sizes)[seg_ids])[run_starts],
        np.diff(run_starts, append=len(offsets)),
    )


def run_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated runs in (``bucket``, ``digest``, ``data``) rows, which must be sorted by bucket."""
    for block in _iter_bucket_blocks(batches):
        buckets, digests, segments = zip(*block)
        seg_ids, run_offsets, counts = find_repeated_runs(segments, length)
        key_columns = {
            "bucket": np.array(buckets)[seg_ids],
            "digest": np.array(digests)[seg_ids],
        }
        yield pa.record_batch({**key_columns, "first": run_offsets, "n_starts": counts})


def _iter_bucket_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple[int, int, bytes]]]:
    block, buffered_bytes = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if buffered_bytes >= BLOCK_BYTES and row[0] != block[-1][0]:
                yield block
                block, buffered_bytes = [], 0
            block.append(row)
            buffered_bytes += len(row[2])
    if block:
        yield block


def _get_prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _find_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than their successors.

    All suffixes in a run of equal bytes have the same type, determined by the next differing byte.
    The last run is L-type because it is larger than the empty suffix.
    """
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _bucket_by_first_byte(
    text: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group suffixes by first byte, preserving their order within each bucket."""
    if len(starts):
        starts = starts[np.argsort(text[starts], kind="stable")]
        first_bytes = text[starts]
        boundaries = np.flatnonzero(first_bytes[1:] != first_bytes[:-1]) + 1
        for low, high in pairwise([0, *boundaries.tolist(), len(starts)]):
            yield int(first_bytes[low]), starts[low:high]
