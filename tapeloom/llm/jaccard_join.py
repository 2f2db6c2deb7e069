"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Each set queries the forest with its full-length paths, and its candidates are verified exactly.
3. A set stops searching once a link at its lowest observed similarity would have been found with the target
   recall. The other sets, including those with no links, shorten their prefixes by one label and verify the new
   candidates. At the latest, the search ends when a pair exactly at the threshold is found with the target recall.

Pairs are never materialized. The candidates in a cell are compared in tiles of bounded size, each of which
returns one row per set. Sets within half the maximum distance of the same pivot form a *clique*: by the triangle
inequality they are all linked, so a tight cluster of near-duplicates costs one comparison per member. When only
classes are needed, any set linked to the pivot joins its clique, since the pivot connects them all.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.components import connected_components
from tapeloom.llm.frames import (
    attach,
    document_key,
    select_keyed_texts,
    prepare_skew_join,
    unique_column_name,
)
from tapeloom.llm.kernels.shingles import (
    compute_jaccard_similarities,
    sketch_batches,
    verify_tile,
)
from tapeloom.llm.lsh_forest import ForestConfig, merge_overlapping_cells
from tapeloom.llm.scratch import ScratchDir
from tapeloom.runtime import empty_dataframe

# Approximate maximum number of sets and characters in each block of a tile.
BLOCK_SETS = 512
BLOCK_CHARS = 2**22


@dataclass(frozen=True)
class _SearchConfig:
    width: int
    threshold: float
    clique_similarity: float
    forest: ForestConfig
    block_sets: int


def assign_similarity_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_links``, ``class_id`` and ``class_size`` columns.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    Texts are lowercased and split on ASCII whitespace; a text with fewer than ``shingle_words`` words is a
    single shingle. ``n_links`` counts the other rows linked to a row, including duplicate texts and duplicate
    rows. A class is a connected component of the link graph, identified by its smallest non-null ``doc_id``.
    Null, empty and blank texts have no links. Long texts are not truncated.
    """
    # The epsilon keeps rounding errors from admitting a set outside the clique radius. Excluded sets are still verified in a tile.
    config = _SearchConfig(
        shingle_words, threshold, (1 + threshold) / 2 + 1e-12, forest, block_sets
    )
    with_classes = attach(docs, _compute_classes(docs, config).drop("is_first"))
    singleton_defaults = {
        "n_links": F.lit(0),
        "class_id": F.col("doc_id"),
        "class_size": F.lit(1),
    }
    return with_classes.withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep a single, unchanged row with the smallest id from each class of ``assign_similarity_classes``."""
    flag_col = unique_column_name(docs, "is_first")
    key_col = unique_column_name(docs, "identity")
    config = _SearchConfig(shingle_words, threshold, threshold, forest, BLOCK_SETS)
    keep_flags = _compute_classes(docs, config).select(
        "key", F.col("is_first").alias(flag_col)
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return (
        attach(distinct_docs, keep_flags, F.col(key_col))
        .filter(F.coalesce(flag_col, F.lit(True)))
        .drop(flag_col, key_col)
    )


def _compute_classes(docs: DataFrame, config: _SearchConfig) -> DataFrame:
    """Compute the similarity class and link count for each ``key`` whose text has at least one word."""
    scratch = ScratchDir(docs.sparkSession, "jaccard-join")
    forest = config.forest
    texts = select_keyed_texts(docs)
    prefixes = forest.prefixes(config.threshold)
    sketch_fn = partial(
        sketch_batches, width=config.width, n_labels=forest.trees * forest.depth
    )
    sketch_schema = "key struct<doc_id: long, text_hash: long>, n_chars long, digest binary, signature binary"
    sketches = scratch.table(
        texts.mapInArrow(sketch_fn, sketch_schema).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )
    sets = scratch.table(_deduplicate_sets(sketches))
    leaves = scratch.table(forest.leaves(sets, prefixes[-1]))

    candidate_sets = sets.join(leaves.select("set_id").distinct(), "set_id").select(
        "key", "set_id", "copies", "n_chars"
    )
    candidates = scratch.table(
        texts.join(candidate_sets, "key").drop("key").dropDuplicates(["set_id"])
    )
    links = _search_forest(candidates, leaves, config, scratch)
    scratch.drop(leaves, candidates)

    roots = connected_components(
        links.select("set_id", "root"), scratch
    ).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = sets.join(roots, "set_id", "left").join(link_counts, "set_id", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    members = scratch.table(
        members.select(
            "digest",
            "key",
            "copies",
            F.coalesce("root", "set_id").alias("root"),
            n_links.alias("n_links"),
        )
    )
    classes = members.groupBy("root").agg(
        _min_document_key().alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = (
        sketches.select("key", "digest")
        .distinct()
        .join(members.drop("key").join(prepare_skew_join(classes), "root"), "digest")
    )
    return scratch.result(
        assignments.selectExpr(
            "key",
            "first.doc_id as class_id",
            "n_links",
            "class_size",
            "key = first as is_first",
        )
    )


def _min_document_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("set_id").alias("set_id"),
        _min_document_key().alias("key"),
        F.count("*").alias("copies"),
        F.max("n_chars").alias("n_chars"),
        F.first("signature").alias("signature"),
    )


def _search_forest(
    candidates: DataFrame, leaves: DataFrame, config: _SearchConfig, scratch: ScratchDir
) -> DataFrame:
    """Search the forest bottom-up, from the longest prefix to the shortest.

    Each output row holds a partial count of a set's ``links``, their minimum similarity (``weakest``)
    and a ``root`` they connect to.
    """
    spark = candidates.sparkSession
    forest = config.forest
    width = config.width
    threshold = config.threshold
    links = empty_dataframe(
        spark, {"set_id": "long", "links": "long", "weakest": "double", "root": "long"}
    )
    # Groups already processed for each set: its previous cells, and its clique encoded as a negative id.
    history = empty_dataframe(spark, {"set_id": "long", "cells": "array<long>"})
    for prefix in forest.prefixes(threshold):
        min_similarities = links.groupBy("set_id").agg(
            F.min("weakest").alias("weakest")
        )
        finished_sets = min_similarities.filter(
            forest.recall(F.col("weakest"), prefix + 1) >= forest.target_recall
        )
        cells = scratch.table(forest.cells(leaves, prefix, finished_sets))
        if prefix == forest.depth:
            pivots = cells.select(
                "set_id", forest.leader_of(F.col("cells")[0]).alias("root")
            )
            links = _build_pivot_cliques(
                pivots, candidates, width, config.clique_similarity, scratch
            )
            history = links.select("set_id", F.array(-1 - F.col("root")).alias("cells"))
        cells = scratch.table(merge_overlapping_cells(cells))
        previous_cells = history.groupBy("set_id").agg(
            F.flatten(F.collect_list("cells")).alias("earlier")
        )
        tiles = _tiles(
            cells.join(previous_cells, "set_id", "left"),
            candidates,
            config.block_sets,
            scratch,
        )
        verified = tiles.groupBy("cell", "first_block", "second_block").applyInArrow(
            lambda tile: verify_tile(tile, width, threshold),
            "set_id long, links long, weakest double, root long",
        )
        links = links.unionByName(scratch.table(verified))
        history = history.unionByName(cells)
    return links


def _build_pivot_cliques(
    pivots: DataFrame,
    candidates: DataFrame,
    width: int,
    min_similarity: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Link the sets that have at least ``min_similarity`` to the same pivot, which is their ``root``."""

    @F.arrow_udf("double")
    def similarity(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return compute_jaccard_similarities(texts, other_texts, width)

    pivot_texts = candidates.select(
        F.col("set_id").alias("root"), F.col("text").alias("pivot")
    )
    pivot_pairs = pivots.join(candidates, "set_id").join(pivot_texts, "root")
    pivot_pairs = scratch.table(
        pivot_pairs.select(
            "set_id", "copies", "root", similarity("text", "pivot").alias("weakest")
        )
    )
    similar_sets = pivot_pairs.filter(F.col("weakest") >= min_similarity)
    members = similar_sets.join(
        prepare_skew_join(
            similar_sets.groupBy("root").agg(F.sum("copies").alias("total"))
        ),
        "root",
    )
    links = members.select(
        "set_id", (F.col("total") - F.col("copies")).alias("links"), "weakest", "root"
    )
    return scratch.table(links.filter(F.col("links") > 0))


def _tiles(
    cells: DataFrame, candidates: DataFrame, block_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate each set's text to its tiles, along with the ``settled`` ids that mark pairs as already processed.

    Each cell is hash-partitioned into blocks, and a tile is a pair of blocks. A cell's *core* is a subset already
    compared within one clique or one other cell. The core occupies the last blocks, which are never paired with
    each other. The cost of a cell therefore scales with its non-core sets, and is zero if there are none.
    """
    previous_cells = F.coalesce("earlier", F.array())
    memberships = cells.join(candidates.select("set_id", "n_chars"), "set_id")
    memberships = memberships.select(
        "*", F.posexplode("cells").alias("before", "cell")
    ).select(
        "set_id",
        "n_chars",
        "cell",
        F.concat(previous_cells, F.slice("cells", 1, F.col("before"))).alias("settled"),
    )
    memberships = scratch.table(_flag_core_members(memberships))

    def count_blocks(condition: Column) -> Column:
        n_sets = F.count_if(condition)
        n_chars = F.sum(F.when(condition, F.col("n_chars")).otherwise(0))
        return F.least(
            n_sets, F.ceil(F.greatest(n_sets / block_sets, n_chars / BLOCK_CHARS))
        )

    in_core = F.col("in_core")
    set_hash = F.xxhash64("set_id")
    block_counts = memberships.groupBy("cell").agg(
        count_blocks(in_core).alias("n_core"), count_blocks(~in_core).alias("n_outer")
    )
    block = F.when(in_core, F.col("n_outer") + F.pmod(set_hash, "n_core")).otherwise(
        F.pmod(set_hash, "n_outer")
    )
    n_partners = F.col("n_outer") + F.when(in_core, 0).otherwise(F.col("n_core"))
    assignments = memberships.join(
        prepare_skew_join(block_counts.filter(F.col("n_outer") > 0)), "cell"
    )
    assignments = assignments.select(
        "set_id",
        "cell",
        "settled",
        block.alias("block"),
        (n_partners - 1).alias("last_partner"),
    )
    assignments = assignments.join(candidates, "set_id").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), "last_partner"))
    )
    return assignments.select(
        "cell",
        F.least("block", "partner").alias("first_block"),
        F.greatest("block", "partner").alias("second_block"),
        (F.col("block") > F.col("partner")).alias("in_second"),
        "set_id",
        "copies",
        "settled",
        "text",
    )


def _flag_core_members(memberships: DataFrame) -> DataFrame:
    """Add an ``in_core`` flag to each (set, cell) row.

    Each set casts one vote per cell: for the ``settled`` cell with the smallest leader, which tends to have
    merged the most nodes, or for its clique as a fallback. The core consists of all sets in the most-voted group,
    regardless of their own votes. The choice of core affects how many comparisons are skipped, never the result.
    """
    vote = F.coalesce(
        F.array_min(F.filter("settled", lambda group_id: group_id >= 0)),
        F.array_min("settled"),
    )
    vote_counts = (
        memberships.groupBy("cell", vote.alias("part"))
        .count()
        .filter(F.col("part").isNotNull())
    )
    cores = vote_counts.groupBy("cell").agg(
        F.max(F.struct("count", "part"))["part"].alias("core")
    )
    in_core = F.coalesce(F.array_contains("settled", F.col("core")), F.lit(False))
    return (
        memberships.join(prepare_skew_join(cores), "cell", "left")
        .withColumn("in_core", in_core)
        .drop("core")
    )
