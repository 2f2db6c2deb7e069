"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tapeloom.llm.kernels.batches import slice_batches_by_size

# Whitespace runs much longer than this cause a stack overflow in the fast encoder's regex.
_LONG_WHITESPACE_PATTERN = r"[\s\pZ\x0B\x85]{200}"


def tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    fast: Encoding | None,
    added_tokens: list[str],
    eos_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each (``doc_id``, ``text``) row into chunks of at most ``max_length`` tokens.

    Use the ``fast`` encoder, if given, where its output matches the reference tokenizer. Texts with added
    tokens or long whitespace runs fall back to the reference tokenizer.
    """
    encode = _make_lazy_encoder(tokenizer_json)
    fallback_pattern = "|".join(
        [_LONG_WHITESPACE_PATTERN, *map(re.escape, added_tokens)]
    )
    for batch in slice_batches_by_size(batches, "text"):
        row_indices, chunk_indices, starts, chunks = [], [], [], []
        use_fallback = pc.match_substring_regex(
            batch["text"], fallback_pattern
        ).to_pylist()
        for i, text in enumerate(batch["text"].to_pylist()):
            ids = (
                encode(text)
                if fast is None or use_fallback[i]
                else fast.encode_to_numpy(text, disallowed_special=())
            )
            ids = np.append(ids, eos_id).astype("<u4")
            for chunk_idx, end in enumerate(
                range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
            ):
                row_indices.append(i)
                chunk_indices.append(chunk_idx)
                starts.append(max(end - max_length, 0))
                chunks.append(ids[starts[-1] : end].tobytes())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pa.array(chunk_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(chunk) // 4 for chunk in chunks], pa.int64()),
                "ids": pa.array(chunks, pa.binary()),
            }
        )


def _make_lazy_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    tokenizer = None

    def encode(text: str) -> list[int]:
        nonlocal tokenizer
        tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode
