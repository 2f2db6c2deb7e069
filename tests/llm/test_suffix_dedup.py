"""Tests that suffix array deduplication removes the same bytes as brute-force substring counting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm.kernels.suffixes import build_lcp_array, build_suffix_array
from tapeloom.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    substitute_words,
)
from tests.rows import collect_dicts


def brute_force_dedup(
    texts: list[str | None], length: int
) -> dict[str | None, tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results[text] = spans, np.frombuffer(data, "u1")[~duplicate_mask].tobytes()
    return results


def assert_matches_brute_force(
    result: list[dict], rows: list[tuple], length: int
) -> None:
    expected = brute_force_dedup([text for _, text in rows], length)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert (row["removed"], row["kept_bytes"]) == expected[row["text"]]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    byte_matches = [
        [a == b for a, b in zip(*pair)] + [False]
        for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [
        matches.index(False) for matches in byte_matches
    ]


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    passage = generate_text(1, 200).replace("é", "e")
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 9000,
        f"{generate_text(2, 90)} | {generate_text(2, 90)}",
    ]
    texts += [
        f"é{generate_text(3, 90)}é",
        f"©{generate_text(3, 90)}è",
        generate_text(9010, 40_000)[-900:-100],
    ]
    # This would only count as a repeat if matches could cross document boundaries.
    texts += [
        generate_text(4, 90),
        generate_text(4, 90)[:250],
        generate_text(4, 90)[250:],
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = collect_dicts(
        remove_repeated_substrings(
            with_clashing_columns(make_documents(spark, rows), "removed")
        )
    )
    assert_matches_brute_force(result, rows, 400)
    assert_clashing_columns_kept(result)


@pytest.mark.parametrize("length", [1, 12, 60])
def test_splitting_oversized_buckets_preserves_result(spark, length):
    rng = random.Random(length)
    texts = [
        substitute_words(generate_text(1, 60), rng.sample(range(60), 3))
        for _ in range(100)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(40)]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        collect_dicts(
            remove_repeated_substrings(
                make_documents(spark, rows), length, max_variants=4
            )
        ),
        rows,
        length,
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()
