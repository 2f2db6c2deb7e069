"""Tests that pieces match the tokenizer's output and pack about as efficiently as best-fit decreasing."""

import os
import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapeloom.llm.packing import pack_pieces, build_sequences
from tapeloom.llm.tokenizing import tokenize_documents
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_dicts, collect_tuples

RNG = random.Random(1)
LENGTHS = {
    "documents": [int(RNG.lognormvariate(4.3, 1)) % 256 + 1 for _ in range(4000)],
    "one hot length": [1] * 3000 + [RNG.randint(1, 256) for _ in range(500)],
    "just over a third": [86] * 501,
}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def bin_totals(rows: list[dict]) -> list[int]:
    totals = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == totals[row["sequence_id"]]
        totals[row["sequence_id"]] += row["length"]
    return list(totals.values())


@pytest.mark.parametrize("mix", LENGTHS)
def test_packing_is_contiguous_and_close_to_best_fit_decreasing(spark, configure, mix):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = collect_dicts(
        pack_pieces(spark.createDataFrame(np.array(LENGTHS[mix]), ["length"]), 256)
    )
    assert sorted(row["length"] for row in rows) == sorted(LENGTHS[mix])
    assert max(bin_totals(rows)) <= 256
    assert len(bin_totals(rows)) <= 1.005 * best_fit_decreasing(LENGTHS[mix], 256)


def test_assigns_best_fit_bin_and_leaves_invalid_lengths_unassigned(spark):
    pieces = spark.createDataFrame(
        [(length,) for length in (6, 7, 8, 2, 3, 4, None, 0, 11)], "length long"
    )
    rows = collect_dicts(pack_pieces(with_clashing_columns(pieces, "offset"), 10))
    assert_clashing_columns_kept(rows)
    assignments = {row["length"]: (row["sequence_id"], row["offset"]) for row in rows}
    assert all(
        assignments[10 - length] == (assignments[length][0], length)
        for length in (6, 7, 8)
    )
    assert assignments[None] == assignments[0] == assignments[11] == (None, None)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_tokenizer_ids_with_remainder_in_first_piece(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *edge_case_rows(),
        (1, "a<|endoftext|>b it's  \n\n 12½"),
        (2, " " * 5000 + "x"),
        (3, " a" * 63),
        (4, " a" * 64),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids), 64)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    pieces = tokenize_documents(
        with_clashing_columns(make_documents(spark, rows), "ids"),
        64,
        tokenizer_file=path,
    )
    assert sorted(
        (tuple(row.values()) for row in collect_dicts(pieces)), key=str
    ) == sorted(expected, key=str)


def test_sequences_contain_each_piece_at_its_offset(spark):
    packed = pack_pieces(
        tokenize_documents(
            make_documents(
                spark, [(i % 5, generate_text(i % 7, 20)) for i in range(40)]
            ),
            64,
        ),
        64,
    )
    sequences = dict(collect_tuples(build_sequences(packed), "sequence_id", "ids"))
    rows = collect_dicts(packed)
    assert sum(map(len, sequences.values())) == sum(len(row["ids"]) for row in rows)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(tokenize_documents(make_documents(spark, []), 64), 64).isEmpty()
