"""Tokenize documents into chunks of token ids for sequence packing."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tapeloom.llm.frames import text_or_empty
from tapeloom.llm.kernels.tokens import tokenize_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code point in the vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenize_documents(
    docs: DataFrame,
    max_length: int,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into chunks of at most ``max_length``.

    Only documents over ``max_length`` are split, and only their first chunk can be partial. The output has
    ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (32-bit little-endian); other columns are dropped. Null or empty text yields only ``end_id``.
    Duplicate rows are tokenized independently.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library format, by default ``DEFAULT_TOKENIZER``
    in the ``TOKENIZER_DIR`` directory. It is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    encoders = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _build_fast_encoder(config), added_tokens)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tokenize_batches(batches, *encoders.value, end_id, max_length)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_fast_encoder(config: dict) -> Encoding | None:
    """Build an equivalent ``tiktoken`` encoder (five times faster), or return None if its ids could differ.

    The ids match for plain byte-level BPE whose token ids follow merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config[name] for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)):
        return None

    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
