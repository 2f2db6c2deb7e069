"""Word shingling, MinHash signatures and exact Jaccard verification within a tile of texts."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tapeloom.llm.kernels.batches import slice_batches_by_size

LABEL_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048
# Elements in more than this many sets of a tile are counted by matrix multiplication; rarer ones pairwise.
_FREQUENCY_THRESHOLD = 16


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. Shorter texts form one shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int, n_labels: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text length, shingle set digest and MinHash signature of each (``key``, ``text``) row.

    Texts with no words are skipped.
    """
    multipliers, offsets = np.random.default_rng(0).integers(
        2**32, size=(2, n_labels), dtype=np.uint32
    )
    multipliers |= 1
    for batch in slice_batches_by_size(batches, "text"):
        row_indices = []
        text_lengths = []
        digests = []
        signatures = []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            shingles = shingle_set(text, width)
            if len(shingles):
                hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
                starts = range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
                minima = [
                    (hashes32[i : i + _SHINGLE_BATCH_SIZE] * multipliers + offsets).min(
                        axis=0
                    )
                    for i in starts
                ]
                row_indices.append(row_idx)
                text_lengths.append(len(text))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                signatures.append(np.min(minima, axis=0).astype(np.uint16).tobytes())
        if row_indices:
            keys = batch["key"].take(row_indices)
            yield pa.record_batch(
                {
                    "key": keys,
                    "n_chars": text_lengths,
                    "digest": digests,
                    "signature": signatures,
                }
            )


def with_longest_matches(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Add ``match``, the length of each leaf's longest common label prefix with another leaf in its tree.

    Leaves must be sorted by ``path`` (the tree index followed by ``depth`` labels), so the longest match is
    always with an adjacent row. Rows at batch boundaries are missing a neighbour and are treated as full matches.
    """
    for batch in batches:
        paths = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint16).reshape(
            -1, depth + 1
        )
        prefix_lengths = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        padded = np.concatenate([[depth], prefix_lengths, [depth]])
        yield batch.append_column(
            "match", pa.array(np.maximum(padded[:-1], padded[1:])[: len(batch)])
        )


def compute_jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, width: int
) -> pa.Array:
    """Compute row-wise Jaccard similarity. Shingle sets are cached because adjacent rows often share a text."""
    similarities = []
    cached_shingle_set = lru_cache(maxsize=2)(shingle_set)
    for pair in zip(left_texts, right_texts):
        left, right = (cached_shingle_set(text.as_py(), width) for text in pair)
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        similarities.append(
            intersection_size / (len(left) + len(right) - intersection_size)
        )
    return pa.array(similarities, pa.float64())


def verify_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Verify pairs by exact Jaccard similarity across a tile's two blocks, or within its only block.

    Pairs that share a ``settled`` entry are skipped because they are counted elsewhere. Return one row per
    matched set with its number of matching documents (``links``), minimum match similarity (``weakest``) and
    connected component ``root``.
    """
    tile = tile.sort_by("in_second")
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_first = len(ids) - int(tile["in_second"].to_numpy().sum())
    is_single_block = tile["first_block"][0] == tile["second_block"][0]
    left = slice(0, n_first)
    right = slice(0 if is_single_block else n_first, len(ids))

    sets = [shingle_set(text.as_py(), width) for text in tile["text"]]
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = _compute_intersection_sizes(sets, left, right)
    similarity = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    settled_entries = [
        np.array(entries, np.int64) for entries in tile["settled"].to_pylist()
    ]
    is_match = (similarity >= threshold) & (
        _compute_intersection_sizes(settled_entries, left, right) == 0
    )
    is_match = np.triu(is_match, 1) if is_single_block else is_match

    n_links = np.zeros(len(ids), np.int64)
    min_scores = np.ones(len(ids))
    scores = np.where(is_match, similarity, 1.0)
    for side, other_side, axis in [(left, right, 1), (right, left, 0)]:
        n_links[side] += np.moveaxis(is_match, axis, 1) @ copies[other_side]
        min_scores[side] = np.minimum(
            min_scores[side], scores.min(axis=axis, initial=1.0)
        )
    src, dst = np.nonzero(is_match)
    roots = _find_component_roots(ids, src, dst + right.start)
    return pa.table(
        {"set_id": ids, "links": n_links, "weakest": min_scores, "root": roots}
    ).filter(n_links > 0)


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the matrix of intersection sizes between ``sets[left]`` and ``sets[right]``.

    A pair is counted only if its right set comes after its left set in ``sets``.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        order
    ]
    counts = np.diff(
        np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1], [True]]))
    )
    is_frequent = np.repeat(counts > _FREQUENCY_THRESHOLD, counts)[: len(elements)]

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    rare_elements = elements[~is_frequent]
    rows = set_indices[~is_frequent]
    for offset in range(1, _FREQUENCY_THRESHOLD):
        matches = np.flatnonzero(rare_elements[offset:] == rare_elements[:-offset])
        if not len(matches):
            break
        np.add.at(
            overlaps.ravel(),
            rows[matches] * len(sets) + rows[matches + offset],
            np.int32(1),
        )

    overlaps = overlaps[left, right]
    rows = set_indices[is_frequent]
    counts = counts[counts > _FREQUENCY_THRESHOLD]
    columns = np.repeat(np.arange(len(counts)), counts)
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        low, high = np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        membership = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(counts) - start)), np.float32
        )
        membership[rows[low:high], columns[low:high] - start] = 1
        overlaps += (membership[left] @ membership[right].T).astype(np.int32)
    return overlaps


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component, given the edges (``src``, ``dst``)."""
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    return roots
