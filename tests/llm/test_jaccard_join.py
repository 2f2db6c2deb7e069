"""Tests that LSH forest links and similarity classes match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import jaccard_join
from tapeloom.llm.components import connected_components
from tapeloom.llm.jaccard_join import drop_near_duplicates, assign_similarity_classes
from tapeloom.llm.lsh_forest import ForestConfig, merge_overlapping_cells
from tapeloom.llm.scratch import ScratchDir
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    substitute_words,
)
from tests.rows import collect_dicts, collect_tuples

RESULT_COLUMNS = ["doc_id", "class_id", "n_links", "class_size"]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    link_counts = np.zeros(len(rows), int)
    labels = np.arange(len(rows))
    for left, right in combinations(range(len(rows)), 2):
        num_shared = len(shingles[left] & shingles[right])
        if num_shared and 5 * num_shared >= 4 * (
            len(shingles[left]) + len(shingles[right]) - num_shared
        ):
            link_counts[[left, right]] += 1
            labels[labels == labels[left]] = labels[right]
    members = [
        [rows[i][0] for i in np.flatnonzero(labels == label)] for label in labels
    ]
    class_ids = [min(set(ids) - {None}, default=None) for ids in members]
    return [
        (row[0], class_id, int(count), len(ids))
        for row, class_id, count, ids in zip(rows, class_ids, link_counts, members)
    ]


@pytest.fixture
def rows() -> list[tuple]:
    """Return a loose near-duplicate cluster, a similarity chain, texts sharing only a passage, and edge cases."""
    rng = random.Random(1)
    base = generate_text(1, 200)
    chain = generate_text(2, 400).split()
    texts = [
        substitute_words(base, rng.sample(range(200), rng.randint(1, 5)))
        for _ in range(150)
    ]
    texts += [base, base, base.upper(), "two words", "Two  words", "two other words"]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{generate_text(3, 70)} {generate_text(10 + i, 15)}" for i in range(40)]
    texts += [substitute_words(generate_text(9010, 40_000), range(39_000, 40_000, 50))]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_links_and_classes_match_brute_force(spark, rows):
    result = collect_dicts(
        assign_similarity_classes(
            with_clashing_columns(make_documents(spark, rows), "class_id"),
            block_sets=40,
        )
    )
    assert sorted(
        (tuple(row[name] for name in RESULT_COLUMNS) for row in result), key=str
    ) == sorted(brute_force_clusters(rows), key=str)
    assert_clashing_columns_kept(result)


def test_deduplication_keeps_one_document_per_class(spark, rows):
    deduplicated = drop_near_duplicates(make_documents(spark, rows)).filter(
        "doc_id < 9000"
    )
    expected = [
        (doc_id,)
        for doc_id, class_id, *_ in brute_force_clusters(rows)
        if doc_id == class_id and doc_id in range(9000)
    ]
    assert collect_tuples(deduplicated, "doc_id") == expected


def test_shorter_prefixes_improve_recall_at_similarity_threshold(spark):
    """At full depth, this forest has under 25% recall for pairs exactly at the threshold."""
    forest = ForestConfig(trees=4, depth=12, target_recall=0.6)
    rows = [
        (2 * pair + side, generate_text(pair, length))
        for pair in range(300)
        for side, length in enumerate((44, 54))
    ]
    observed_recall = (
        assign_similarity_classes(make_documents(spark, rows), forest=forest)
        .agg(F.avg("n_links"))
        .first()[0]
    )
    assert forest.recall(0.8, forest.depth) < 0.25
    assert observed_recall == pytest.approx(
        forest.recall(0.8, forest.prefixes(0.8)[-1]), abs=0.08
    )


def test_resolves_clique_without_pairwise_comparisons(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    row_counts = []

    def tiles_spy(*args):
        rows = original_tiles(*args)
        row_counts.append(rows.count())
        return rows

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    rows = [
        (doc_id, f"{generate_text(1, 150)} visitor{doc_id}") for doc_id in range(1500)
    ]
    result = assign_similarity_classes(make_documents(spark, rows))
    assert set(collect_tuples(result, *RESULT_COLUMNS[1:])) == {(0, 1499, 1500)}
    assert sum(row_counts) == 0


def test_previously_compared_sets_are_only_compared_with_new_sets(spark):
    """Sets 0 to 3 were already compared in cell 1. Cell 2 has three of them; cell 3 has all four plus a new set."""
    cells = [
        (0, [2, 3], [1]),
        (1, [2, 3], [1]),
        (2, [2, 3], [1]),
        (3, [3], [1]),
        (4, [3], None),
    ]
    cells = spark.createDataFrame(
        cells, "set_id long, cells array<long>, earlier array<long>"
    )
    candidates = spark.range(5).selectExpr(
        "id as set_id", "1 as copies", "4 as n_chars", "'text' as text"
    )
    tiles = jaccard_join._tiles(cells, candidates, 10, ScratchDir(spark, "test"))
    new_set_rows = [(3, 0, 0, False, 4), (3, 0, 1, False, 4)]
    old_set_rows = [(3, 0, 1, True, i) for i in range(4)]
    assert (
        collect_tuples(
            tiles, "cell", "first_block", "second_block", "in_second", "set_id"
        )
        == new_set_rows + old_set_rows
    )


@pytest.fixture
def loose_group() -> list[tuple]:
    """Return synthetic near-duplicates of one text that are too dissimilar to form a single clique."""
    rng = random.Random(2)
    base = generate_text(1, 200)
    return [
        (doc_id, substitute_words(base, rng.sample(range(200), rng.randint(2, 3))))
        for doc_id in range(500)
    ]


@pytest.fixture
def cells_per_set(monkeypatch) -> list[float]:
    """Record the mean number of cells in which a set is compared, for each prefix length searched."""
    original_tiles, means = jaccard_join._tiles, []

    def tiles_spy(cells, *args):
        means.append(cells.agg(F.avg(F.size("cells"))).first()[0] or 0)
        return original_tiles(cells, *args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return means


def test_finds_all_links_in_loose_cluster_using_few_cells(
    spark, loose_group, cells_per_set
):
    assert collect_tuples(
        assign_similarity_classes(make_documents(spark, loose_group)), *RESULT_COLUMNS
    ) == brute_force_clusters(loose_group)
    assert max(cells_per_set) < 2


def test_deduplicates_loose_cluster_using_few_cells(spark, loose_group, cells_per_set):
    expected = [
        (doc_id,)
        for doc_id, class_id, *_ in brute_force_clusters(loose_group)
        if doc_id == class_id
    ]
    assert (
        collect_tuples(
            drop_near_duplicates(make_documents(spark, loose_group)), "doc_id"
        )
        == expected
    )
    assert max(cells_per_set) < 2


def test_merges_cell_into_larger_cell_only_on_majority_overlap(spark):
    """Cell 9 contains two of the three sets in cell 1, and one of the two sets in cell 2."""
    cells = [(0, [1, 9]), (1, [1, 9]), (2, [1]), (3, [2, 9]), (4, [2]), (5, [9])]
    merged = merge_overlapping_cells(
        spark.createDataFrame(cells, "set_id long, cells array<long>")
    )
    assert collect_tuples(merged, "set_id", "cells") == [
        (0, [9]),
        (1, [9]),
        (2, [9]),
        (3, [2, 9]),
        (4, [2]),
        (5, [9]),
    ]


def test_deduplication_keeps_single_row_with_smallest_id(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (5, text),
        *[(3, f"{text} more")] * 2,
        (8, generate_text(2, 100)),
        (9, None),
        (10, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "is_first")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "is_first") == [
        (3, "mine"),
        (8, "mine"),
        (9, "mine"),
        (10, "mine"),
    ]


def test_empty_input_produces_no_classes(spark):
    assert assign_similarity_classes(make_documents(spark, [])).isEmpty()


def test_rejects_forest_too_small_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        ForestConfig(trees=2).prefixes(0.8)


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "one long, other long"), ScratchDir(spark, "test")
    )
    assert collect_tuples(roots, "node", "root") == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
