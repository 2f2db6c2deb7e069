"""Test that stored tables stay consistent when the jobs that write them fail or are retried."""

from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeloom.jobs.backfill import backfill_factors, backfill_levels
from tapeloom.jobs.closing_books import ClosingBooks
from tapeloom.jobs.maintenance import (
    archive_days,
    compact,
    import_history,
    merge_missing,
)
from tapeloom.runtime import get_shared_dir
from tapeloom.schemas import RAW_SCHEMAS, STORED_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.files import Folder
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.table import Load, Table
from tapeloom.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, expected_rows
from tests.rows import at, delta, frame, snapshot, collect_tuples


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("alder", "trades")


@pytest.fixture
def trades(spark):
    """Return two copies each of four trades: three spread over two days and one with a null event time."""
    event_times = [at(1), at(2), at(days=1), None]
    return frame(
        spark,
        STORED_SCHEMAS["trades"],
        [{"event_ts": event_ts, "price": 1} for event_ts in event_times] * 2,
    )


def list_partition_files(table: Table, date_pattern: str = "*") -> list[Path]:
    return sorted(Path(table.path).glob(f"event_date={date_pattern}/*.parquet"))


def stored(table: Table):
    return table.read().drop("event_date")


def test_files_are_partitioned_by_utc_date_and_sorted_by_symbol_and_time(
    spark, warehouse, table, sample_dir
):
    import_history(Dataset(spark, sample_dir), warehouse, ["trades"])
    assert len(list_partition_files(table, "2025*")) == 4
    for path in list_partition_files(table, "2025*"):
        rows = pq.ParquetFile(path).read().to_pylist()
        assert {f"event_date={row['event_ts'].date()}" for row in rows} == {
            path.parent.name
        }
        assert rows == sorted(rows, key=lambda row: (row["symbol"], row["event_ts"]))


def test_daily_files_are_range_partitioned_and_split_skewed_symbol(
    spark, table, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    symbol_expr = "if(id % 3 = 0, 'M', chr(65 + id % 26)) as symbol"
    table.append(
        spark.range(9000).selectExpr(
            "'alder' as exchange", symbol_expr, "timestamp_seconds(id) as event_ts"
        )
    )
    symbols_per_file = sorted(
        pq.ParquetFile(path).read()["symbol"].to_pylist()
        for path in list_partition_files(table)
    )
    assert len(symbols_per_file) == 8 and max(map(len, symbols_per_file)) < 1500
    assert all(
        earlier[-1] <= later[0]
        for earlier, later in pairwise(
            sorted((symbols[0], symbols[-1]) for symbols in symbols_per_file)
        )
    )


def test_identical_rows_from_another_export_are_not_treated_as_retry(
    spark, warehouse, table, trades, tmp_path
):
    for folder in ("first", "second", "first"):
        trades.write.mode("ignore").parquet(
            str(tmp_path / folder / "alder_trades.parquet")
        )
        import_history(
            Dataset(spark, str(tmp_path / folder)),
            Warehouse(spark, warehouse.root, ["alder"]),
            ["trades"],
        )
    assert_same_rows(stored(table), trades.union(trades))


def test_time_range_excludes_start_includes_end_and_prunes_partitions(
    warehouse, table, trades, capsys
):
    warehouse.provision(["trades"])
    table.append(trades)
    assert (
        collect_tuples(warehouse.history("trades", since=at(2)), "event_ts")
        == [(at(days=1),)] * 2
    )
    history_df = warehouse.history("trades", since=at(1), until=at(2))
    assert collect_tuples(history_df, "event_ts") == [(at(2),)] * 2
    history_df.explain("formatted")
    partition_filters = (
        capsys.readouterr().out.split("PartitionFilters:")[1].splitlines()[0]
    )
    assert ">= 2024-01-01" in partition_filters and "<= 2024-01-01" in partition_filters


def test_registered_tables_reflect_later_appends(spark, warehouse, table, trades):
    warehouse.register()
    statement = (
        "select count(*), count_if(event_date = date '2024-01-02') from alder_trades"
    )
    assert tuple(spark.sql(statement).first()) == (0, 0)
    table.append(trades)
    assert tuple(spark.sql(statement).first()) == (8, 2)


def test_archiving_recovers_from_failure_and_appends_late_rows(
    spark, warehouse, table, trades, tmp_path, monkeypatch
):
    archive = Warehouse(spark, str(tmp_path / "archive"))
    original_take = Folder.take
    cutoff_date = at(days=1).date()

    def fail_after_first_move(folder: Folder, path: str) -> None:
        original_take(folder, path)
        raise OSError("stopped")

    table.append(trades)
    archive_days(warehouse, archive, cutoff_date)
    table.append(trades)
    table.append(trades)
    retained_files = list_partition_files(table, "2024-01-02")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "take", fail_after_first_move)
        archive_days(warehouse, archive, cutoff_date)
    archive_days(warehouse, archive, cutoff_date)
    assert (
        collect_tuples(archive.read("trades"), "event_date") == [(at(0).date(),)] * 12
    )
    assert (
        collect_tuples(table.read(), "event_date")
        == [(None,)] * 6 + [(cutoff_date,)] * 6
    )
    assert list_partition_files(table, "2024-01-02") == retained_files


def test_retried_load_appends_only_missing_rows(table, trades):
    table.append(trades, Load("first"))
    table.append(trades, Load("first_too"))
    list_partition_files(table, "2024-01-01")[0].unlink()
    for _ in range(2):
        table.append(trades, Load("first"))
    assert_same_rows(stored(table), trades.union(trades))


def test_orphaned_task_files_from_crashed_job_are_never_committed(table, trades):
    orphaned_dir = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000/event_date=2024-01-01"
    trades.write.parquet(orphaned_dir)
    table.append(trades)
    assert_same_rows(stored(table), trades)


def test_compaction_failure_between_partition_delete_and_replace_loses_no_data(
    spark, warehouse, table, trades, monkeypatch
):
    def fail_after_delete(self: Table, staging_path: str, distinct: bool) -> None:
        for path in list_partition_files(self, "2024-01-01"):
            path.unlink()
        raise OSError("stopped")

    table.append(trades)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_replace_from", fail_after_delete)
        compact(warehouse, ["trades"])

    late_df = frame(spark, STORED_SCHEMAS["trades"], [{"event_ts": at(3)}])
    table.append(late_df)
    compact(warehouse, ["trades"], days_per_step=2)
    assert_same_rows(stored(table), trades.distinct().union(late_df))


def test_read_partitions_of_scans_only_matching_partitions(table, trades):
    table.append(trades)
    # Write invalid Parquet so that any read of this partition fails.
    list_partition_files(table, "2024-01-02")[0].write_bytes(b"unreadable")
    other_days_df = trades.filter(~F.col("event_ts").eqNullSafe(at(days=1)))
    assert_same_rows(
        table.read_partitions_of(other_days_df).drop("event_date"), other_days_df
    )


def test_compacting_one_partition_leaves_others_unchanged(warehouse, table, trades):
    table.append(trades)
    other_files = list_partition_files(table, "2024-01-02")
    compact(warehouse, ["trades"], [at(0).date()])
    assert list_partition_files(table, "2024-01-02") == other_files
    assert table.read().count() == 6


def test_cleared_tables_keep_schema_and_accept_appends(spark, warehouse, table, trades):
    table.append(trades)
    other_table = Warehouse(spark, warehouse.root, ["cedar"]).table("cedar", "trades")
    other_table.append(trades)
    warehouse.clear()
    assert spark.read.parquet(table.path).dtypes[:-1] == list(
        STORED_SCHEMAS["trades"].items()
    )
    assert table.read().isEmpty()
    table.append(trades)
    assert len(list_partition_files(table, "2024*")) == 2
    assert_same_rows(stored(table), stored(other_table))


def test_clear_rejects_directory_with_unrelated_files(table, trades):
    table.append(trades)
    (Path(table.path) / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        table.clear()
    assert len(list_partition_files(table)) == 3


def test_merge_is_idempotent_and_append_only(
    spark, warehouse, table, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    quarantine = Quarantine(spark, str(tmp_path))
    import_history(dataset, warehouse, ["trades"])
    original_files = list_partition_files(table)
    counts = []
    for _ in range(2):
        merge_missing(dataset.deliveries(), warehouse, quarantine)
        counts.append(
            (table.read().count(), quarantine.dead_letters(["trades"]).read().count())
        )
    assert counts[0] == counts[1] and counts[0][1] > 0
    assert set(original_files) < set(list_partition_files(table))


def test_backfill_is_idempotent(spark, warehouse, awkward_dir, tmp_path):
    feed = Dataset(spark, awkward_dir)
    for _ in range(2):
        backfill_levels(feed, warehouse, Quarantine(spark, str(tmp_path)))
        backfill_factors(feed, warehouse)
    for datatype in ("l2", "factors"):
        expected = expected_rows(f"{datatype}_ingest", awkward_dir)
        ingested_df = warehouse.read(datatype).filter("ingest_ts is not null")
        assert_same_rows(ingested_df.select(*expected.column_names), expected)


def test_closing_books_match_reference_after_overlapping_runs(
    spark, awkward_dir, tmp_path
):
    messages_df = Dataset(spark, awkward_dir).raw("book")
    p30, p60, p80 = messages_df.approxQuantile("msg_no", [0.3, 0.6, 0.8], 0)
    books = ClosingBooks(spark, str(tmp_path / "books"))
    for low, high in [(-1e18, p30), (p30, p80), (p60, 1e18)]:
        books.update(messages_df.filter(F.col("msg_no").between(low, high)))
    assert_same_rows(books.levels(), expected_rows("daily_closing_books", awkward_dir))


def test_empty_closing_book_has_no_levels_and_accepts_deltas(spark, tmp_path):
    books = ClosingBooks(spark, str(tmp_path / "books"))
    runs = [
        (snapshot([(1, 1)], msg_no=1), [(1,)]),
        (delta([(1, 0)], msg_no=2), []),
        (delta([(5, 1)], msg_no=3), [(5,)]),
    ]
    for message, expected_prices in runs:
        books.update(frame(spark, RAW_SCHEMAS["book"], [message]))
        assert collect_tuples(books.levels(), "price") == expected_prices


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
