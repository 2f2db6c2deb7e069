"""Score a text by the difference in its compressed size under two zstandard dictionaries."""

from collections.abc import Callable

import zstandard

COMPRESSION_LEVEL = 3
# Compress in blocks. Otherwise back-references within a long text would soon outweigh the dictionary.
BLOCK_BYTES = 1024


def split_into_blocks(data: bytes) -> list[bytes]:
    """Split ``data`` into consecutive blocks of at most ``BLOCK_BYTES``."""
    return [
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    ]


def make_margin_scorer(good_dict: bytes, bad_dict: bytes) -> Callable[[bytes], float]:
    """Return a function that computes the bytes saved by ``good_dict`` relative to ``bad_dict``, per input byte."""
    compress_with_good, compress_with_bad = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (good_dict, bad_dict)
    )

    def compute_margin(data: bytes) -> float:
        return sum(
            len(compress_with_bad(block)) - len(compress_with_good(block))
            for block in split_into_blocks(data)
        ) / max(len(data), 1)

    return compute_margin
