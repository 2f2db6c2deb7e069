"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree maps a set to a path of MinHash labels. Two sets with Jaccard similarity ``s`` share a given label
with probability ``s``, so more similar sets tend to share longer path prefixes. Each trie is stored as its
sorted leaves, which makes the leaves under any node contiguous.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import prepare_skew_join
from tapeloom.llm.kernels.shingles import LABEL_BYTES, with_longest_matches


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters: number of trees, labels per full path, and the target recall that ends a search."""

    trees: int = 40
    depth: int = 7
    target_recall: float = 0.99999

    def recall(self, similarity: float | Column, prefix_length: int) -> float | Column:
        """Return the probability that two sets with this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def prefixes(self, threshold: float) -> range:
        """Return prefix lengths to search, from full depth to the first that meets target recall at ``threshold``."""
        for min_prefix_length in range(self.depth, 0, -1):
            if self.recall(threshold, min_prefix_length) >= self.target_recall:
                return range(self.depth, min_prefix_length - 1, -1)
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at {threshold}"
        )

    def leaves(self, sets: DataFrame, min_prefix_length: int) -> DataFrame:
        """Build sorted trie leaves from (``set_id``, ``signature``) rows.

        Keep only leaves whose longest common prefix with another leaf (``match``) is at least ``min_prefix_length``.
        """
        path_bytes = self.depth * LABEL_BYTES
        tree = F.col("tree")
        tree_prefix = F.unhex(F.lpad(F.hex(tree), 2 * LABEL_BYTES, "0"))
        leaves = sets.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        ).select(
            F.concat(
                tree_prefix, F.substring("signature", tree * path_bytes + 1, path_bytes)
            ).alias("path"),
            "set_id",
        )
        tries = leaves.repartitionByRange("path", "set_id").sortWithinPartitions("path")
        add_matches = partial(with_longest_matches, depth=self.depth)
        return tries.mapInArrow(
            add_matches, "path binary, set_id long, match long"
        ).filter(F.col("match") >= min_prefix_length)

    def cells(
        self, leaves: DataFrame, prefix_length: int, resolved_sets: DataFrame
    ) -> DataFrame:
        """Assign each set its ``cells`` (candidate buckets) at one prefix length. Sets sharing a node share a cell.

        Nodes that contain only ``resolved_sets`` are skipped. Similar sets collide in most trees, so nodes
        with the same minimum ``set_id`` (their *leader*) are merged into one cell. Each set ends up in only
        a few cells, at most one per tree.
        """
        members = leaves.filter(F.col("match") >= prefix_length)
        members = members.select(
            "set_id",
            F.substring("path", 1, (prefix_length + 1) * LABEL_BYTES).alias("node"),
        )
        nodes = (
            members.join(
                resolved_sets.select("set_id", F.lit(1).alias("satisfied")),
                "set_id",
                "left",
            )
            .groupBy("node")
            .agg(
                F.min("set_id").alias("leader"),
                F.count("*").alias("sets"),
                F.count("satisfied").alias("satisfied"),
            )
            .filter((F.col("sets") > 1) & (F.col("satisfied") < F.col("sets")))
        )
        cell = F.col("leader") * self.depth + (prefix_length - 1)
        candidates = members.join(prepare_skew_join(nodes), "node")
        return candidates.groupBy("set_id").agg(
            F.sort_array(F.collect_set(cell)).alias("cells")
        )

    def leader_of(self, cell: Column) -> Column:
        """Decode a cell's leader (its minimum ``set_id``) from the cell id."""
        return F.call_function("div", cell, F.lit(self.depth))


def merge_overlapping_cells(cells: DataFrame) -> DataFrame:
    """Merge overlapping cells by majority vote and return each set's updated ``cells``.

    Each set votes for the largest cell it belongs to. A cell is merged into the one most of its sets vote for.

    Loose near-duplicate clusters gain leaders as they grow, and those leaders' cells contain mostly the same
    sets. After merging, each set appears about once. Cells move as a whole, so sets that shared a cell still do.
    """
    members = cells.select("set_id", F.explode("cells").alias("cell"))
    with_sizes = members.join(
        prepare_skew_join(members.groupBy("cell").agg(F.count("*").alias("sets"))),
        "cell",
    )
    cells_by_set = with_sizes.groupBy("set_id").agg(
        F.collect_list(F.struct("sets", "cell")).alias("own")
    )
    votes = cells_by_set.select(
        F.inline("own"), F.array_max("own")["cell"].alias("largest")
    ).filter("cell != largest")
    merge_targets = (
        votes.groupBy("cell", "sets", "largest")
        .count()
        .filter(2 * F.col("count") > F.col("sets"))
    )
    remapped = members.join(
        prepare_skew_join(merge_targets.select("cell", "largest")), "cell", "left"
    )
    return remapped.groupBy("set_id").agg(
        F.sort_array(F.collect_set(F.coalesce("largest", "cell"))).alias("cells")
    )
