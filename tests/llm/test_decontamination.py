"""Tests that spaced-seed matching finds the same overlaps as a brute-force search over all alignments."""

import re
from itertools import combinations

import pytest

from tapeloom.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    substitute_words,
)
from tests.rows import collect_dicts, collect_tuples

# Maximum number of substitutions allowed, keyed by item length in words.
ALLOWED_MISMATCHES = {3: 0, 4: 0, 5: 0, 6: 0, 7: 1, 8: 1, 9: 1, 10: 2, 11: 2, 12: 2}


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def overlaps(text: str, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    min_matches = (
        len(item_words) - ALLOWED_MISMATCHES[len(item_words)]
        if len(item_words) < 13
        else 11
    )
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False


def test_matches_up_to_two_substitutions_at_any_position(spark):
    items = [generate_text(1, 13), generate_text(2, 40), generate_text(3, 8)]
    substitutions = [
        positions for count in (1, 2, 3) for positions in combinations(range(13), count)
    ]
    passages = [substitute_words(items[0], positions) for positions in substitutions]
    passages += [substitute_words(items[1], range(0, 40, step)) for step in range(2, 9)]
    passages += [" ".join(items[1].split()[5 : 5 + length]) for length in (10, 11)]
    passages += [items[2].upper(), substitute_words(items[2], [7])]
    texts = [
        f"{generate_text(100 + i, i % 3)} {passage} {generate_text(-i - 100, i % 2)}"
        for i, passage in enumerate(passages)
    ]

    flagged = flag_contaminated(
        make_documents(spark, list(enumerate(texts))),
        make_benchmark(spark, list(enumerate(items))),
    )
    actual = [
        [overlap["item_id"] for overlap in matches]
        for _, matches in collect_tuples(flagged, "doc_id", "overlaps")
    ]
    assert actual == [
        [i for i, item in enumerate(items) if overlaps(text, item)] for text in texts
    ]
    assert sum(map(bool, actual[: len(substitutions)])) == 13 + 78


def test_mismatch_tolerance_scales_with_length_for_short_items(spark):
    items = {length: generate_text(length, length) for length in ALLOWED_MISMATCHES}
    cases = [
        (length, positions)
        for length, max_mismatches in ALLOWED_MISMATCHES.items()
        for count in range(max_mismatches + 2)
        for positions in combinations(range(length), count)
    ]
    texts = [
        "before " * (i % 3) + substitute_words(items[length], positions)
        for i, (length, positions) in enumerate(cases)
    ]
    flagged = flag_contaminated(
        make_documents(spark, list(enumerate(texts))),
        make_benchmark(spark, list(items.items())),
    )
    result = collect_tuples(flagged, "doc_id", "overlaps")
    actual = [
        [(overlap["item_id"], overlap["matched_words"]) for overlap in matches]
        for _, matches in result
    ]
    assert actual == [
        (
            [(length, length - len(positions))]
            if len(positions) <= ALLOWED_MISMATCHES[length]
            else []
        )
        for length, positions in cases
    ]


def test_min_item_words_enables_matching_one_and_two_word_items(spark):
    docs = make_documents(spark, [(1, "a bade b"), (2, "figo, huka"), (3, "huka figo")])
    items = make_benchmark(spark, [(1, "bade"), (2, "figo huka"), (3, "")])
    assert collect_tuples(
        drop_contaminated(docs, items, min_item_words=1), "doc_id"
    ) == [(3,)]


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 20)
    rows = [
        *edge_case_rows(),
        *[(1, f"{generate_text(2, 30_000)} {item}")] * 2,
        (None, f"{item} and again {item}"),
    ]
    items = make_benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "the of")]
    )
    docs = with_clashing_columns(make_documents(spark, rows), "overlaps")

    result = collect_dicts(flag_contaminated(docs, items))
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    actual = [
        (row["doc_id"], *overlap.values())
        for row in result
        for overlap in row["overlaps"]
    ]
    match_starts = [(1, 30_000), (1, 30_000), (None, 0)]
    expected = [
        (doc_id, item_id, start, start + 20, 20)
        for doc_id, start in match_starts
        for item_id in (None, 7)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_tuples(clean_docs, "overlaps") == [("mine",)] * len(edge_case_rows())


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert flag_contaminated(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    assert collect_tuples(
        flag_contaminated(make_documents(spark, rows), make_benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_flags_contamination_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_huge
):
    docs = make_documents(spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))])
    flagged = flag_contaminated(
        docs, make_benchmark(spark, [(1, generate_text(2, 15))])
    )
    assert collect_tuples(flagged, "doc_id", "contaminated") == [(1, False), (2, True)]


def test_rejects_masks_that_can_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="can miss"):
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, []), masks=["111111"]
        )
