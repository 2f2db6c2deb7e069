"""Tests for weighted shard assignment and minimal data movement when resharding."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeloom.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.rows import collect_dicts, collect_tuples

NUM_KEYS = 60_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    counts = records.groupBy(
        shard_for_key(F.col("doc_id"), {3: 1, 7: 2, 20: 5}).alias("shard")
    ).count()
    assert dict(collect_tuples(counts, "shard", "count")) == pytest.approx(
        {3: NUM_KEYS / 8, 7: NUM_KEYS / 4, 20: NUM_KEYS * 5 / 8}, 0.03
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(records):
    ((shard, count),) = collect_tuples(
        find_moved_records(records, 16, 17).groupBy("to_shard").count(),
        "to_shard",
        "count",
    )
    assert shard == 16 and count == pytest.approx(NUM_KEYS / 17, 0.05)


def test_records_move_only_from_removed_or_downweighted_shard(records):
    for new_weights in ({0: 1, 2: 1}, {0: 1, 1: 0.5, 2: 1}):
        assert collect_tuples(
            find_moved_records(records, 3, new_weights).select("from_shard").distinct(),
            "from_shard",
        ) == [(1,)]


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *edge_case_rows(),
        *((doc_id, "a") for doc_id in range(600)),
        *[(None, None)] * 300,
    ]
    result = collect_dicts(
        assign_shards(with_clashing_columns(make_documents(spark, rows), "slot"), 4)
    )
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    slots_by_shard = defaultdict(list)
    for row in result:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row["doc_id"], row["shard"]) for row in result}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert assign_shards(make_documents(spark, []), 4).isEmpty()


def test_written_shards_are_sorted_by_slot(records, tmp_path):
    write_shards(assign_shards(records, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [0, {0: 1, 1: 0}])
def test_rejects_zero_shard_count_or_weight(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), shards)
