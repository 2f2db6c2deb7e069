"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing the record key with the shard id, and the record goes to the highest-scoring
shard. Scores are independent of other shards, so adding a shard only moves records into it, removing one
only moves its own records, and changing a weight only moves records to or from that shard.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import attach, nested_literal, unique_column_name
from tapeloom.llm.ranking import rank_in_groups
from tapeloom.llm.scratch import ScratchDir

# Either a count of equally weighted shards with zero-based ids, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for ``key``. Keys are distributed in proportion to shard weight.

    Null is hashed like any other key, so all null keys go to the same shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) <= 0:
        raise ValueError("sharding needs at least one shard, and positive weights")
    shard_entries = [
        {"id": shard, "weight": float(weight)} for shard, weight in weights.items()
    ]

    def score_shard(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform) / shard["weight"]).alias("draw"), shard["id"].alias("id")
        )

    return F.array_max(
        F.transform(
            nested_literal(shard_entries, "array<struct<id: int, weight: double>>"),
            score_shard,
        )
    )["id"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key_col: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within it.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with
    equal or null keys share a shard and get adjacent slots in no guaranteed order. Only the key column
    is used, so null, empty and long texts do not affect the result.
    """
    scratch = ScratchDir(df.sparkSession, "sharding")
    row_id_col = unique_column_name(df, "row_no")
    indexed = scratch.table(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    records = indexed.select(
        F.col(row_id_col).alias("key"),
        shard_for_key(F.col(key_col), shards).alias("shard"),
        F.xxhash64(key_col).alias("hash"),
    )
    slots = rank_in_groups(records, ["shard"], ["hash", "key"], scratch).rows
    return attach(
        indexed,
        slots.select("key", "shard", F.col("rank").alias("slot")),
        F.col(row_id_col),
    ).drop(row_id_col)


def find_moved_records(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move during resharding, with ``from_shard`` and ``to_shard``."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(F.col(key_col), old_shards),
            "to_shard": shard_for_key(F.col(key_col), new_shards),
        }
    )
    return assignments.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
