"""Plans that provision, load, maintain and truncate the warehouse tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import DATATYPES, INSTRUMENT
from tapeloom.functions.times import utc_date
from tapeloom.jobs.backfill import backfill_factors, backfill_levels
from tapeloom.jobs.closing_books import ClosingBooks
from tapeloom.jobs.maintenance import (
    archive_days,
    compact,
    import_history,
    merge_missing,
)
from tapeloom.plans import CHECKED_AT, EXPORTED_DATATYPES, RETENTION_START
from tapeloom.runtime import new_scratch_dir, materialize, run_concurrently, union_all
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming.ingest import load_topics
from tapeloom.streaming.runner import Run, await_queries

_DAY_KEYS = ["table_name", "event_date"]


def tables_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision all tables, import the history, provision again and summarise each table's contents."""
    warehouse = _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES, provision=True)
    warehouse.provision()
    table_stats = (
        _count_rows_by_day(warehouse, DATATYPES, "count")
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(event_date is null, count, 0)) as undated_rows"),
            F.count("event_date").alias("day_count"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
    )
    return (
        _list_column_names(warehouse).join(table_stats, "table_name", "left").fillna(0)
    )


def tables_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the warehouse tables, preserving their schemas; count rows before and after."""
    warehouse = _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES, provision=True)
    counts_before = materialize(_count_rows_by_day(warehouse, DATATYPES, "rows_before"))
    warehouse.clear()
    counts = _combine_counts(
        ["table_name"],
        counts_before,
        _count_rows_by_day(warehouse, DATATYPES, "rows_after"),
    )
    return counts.join(_list_column_names(warehouse), "table_name", "right").fillna(0)


def tables_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate a copy of the warehouse tables; count rows per day before and after."""
    warehouse = _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES)
    counts_before = materialize(
        _count_rows_by_day(warehouse, EXPORTED_DATATYPES, "rows_before")
    )
    compact(warehouse, EXPORTED_DATATYPES)
    return _combine_counts(
        _DAY_KEYS,
        counts_before,
        _count_rows_by_day(warehouse, EXPORTED_DATATYPES, "rows_after"),
    )


def tables_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a copy of the warehouse in the catalog; count rows per day before and after a load from the bus."""
    warehouse = _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES)
    warehouse.register()

    def compute_daily_stats(count_col: str) -> DataFrame:
        df = union_all(
            spark.table(name).withColumn("table_name", F.lit(name))
            for name in warehouse.tables()
        )
        return df.groupBy(*_DAY_KEYS).agg(
            F.count("*").alias(count_col), F.max("ingest_ts").alias("max_ingest_ts")
        )

    counts_before = materialize(
        compute_daily_stats("rows_before").drop("max_ingest_ts")
    )
    deliveries = Dataset(spark, data_dir).streaming().deliveries()
    await_queries(
        [
            load_topics(
                deliveries,
                warehouse,
                _quarantine(spark),
                Run(new_scratch_dir(spark, "checkpoint")),
            )
        ]
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("rows_before", "rows_after", "max_ingest_ts")
    ]
    return (
        union_all([counts_before, compute_daily_stats("rows_after")])
        .groupBy(*_DAY_KEYS)
        .agg(*agg_exprs)
        .fillna(0)
    )


def history_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last hour of event time from a copy of the warehouse tables, with partition pruning by date."""
    warehouse = _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES)
    df = warehouse.read(
        "trades",
        "l2",
        "factors",
        since=CHECKED_AT - timedelta(hours=1),
        until=CHECKED_AT,
    )
    leading_cols = ["table_name", *INSTRUMENT, "side", "price", "amount"]
    ts_cols = ["event_ts", "receipt_ts", "ingest_ts"]
    return df.select(
        *leading_cols, *df.drop(*leading_cols, *ts_cols, "event_date").columns, *ts_cols
    )


def history_archival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions past retention from a copy of the warehouse; summarise both tiers by day and symbol."""
    tiers = {
        "live": _copy_warehouse(spark, data_dir, EXPORTED_DATATYPES),
        "archive": Warehouse(spark, new_scratch_dir(spark, "archive")),
    }
    archive_days(tiers["live"], tiers["archive"], RETENTION_START)
    df = union_all(
        warehouse.read(*EXPORTED_DATATYPES).withColumn("tier", F.lit(tier))
        for tier, warehouse in tiers.items()
    )
    return df.groupBy("table_name", "tier", "event_date", "symbol").agg(
        F.count("*").alias("row_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def late_trades_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing trades from the bus into a copy of the trade tables; count rows per day."""
    warehouse = _copy_warehouse(spark, data_dir, ["trades"])
    counts_before = materialize(
        _count_rows_by_day(warehouse, ["trades"], "rows_before")
    )
    inserted = (
        merge_missing(
            Dataset(spark, data_dir).deliveries(), warehouse, _quarantine(spark)
        )
        .groupBy("table_name", utc_date("event_ts").alias("event_date"))
        .agg(F.count("*").alias("rows_inserted"))
    )
    return _combine_counts(
        _DAY_KEYS,
        counts_before,
        inserted,
        _count_rows_by_day(warehouse, ["trades"], "rows_after"),
    )


def l2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the L2 tables, overwriting the recorded days; summarise by day and symbol."""
    warehouse = _copy_warehouse(spark, data_dir, ["l2"])
    backfill_levels(Dataset(spark, data_dir), warehouse, _quarantine(spark))
    return (
        warehouse.read("l2")
        .groupBy("table_name", "symbol", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_snapshot").alias("snapshot_rows"),
            F.expr("count_if(amount <= 0) as removal_rows"),
            F.expr("sum(if(price > 0 and amount > 0, price * amount, 0)) as notional"),
        )
    )


def factors_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the factor tables from recorded order book messages in one batch."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "tables"))
    backfill_factors(Dataset(spark, data_dir), warehouse)
    return warehouse.read("factors").drop("ingest_ts", *_DAY_KEYS)


def daily_closing_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full end-of-day order book for each instrument and day."""
    books = ClosingBooks(spark, new_scratch_dir(spark, "closing-books"))
    books.update(Dataset(spark, data_dir).raw("book"))
    return books.levels()


def _copy_warehouse(
    spark: SparkSession,
    data_dir: str,
    datatypes: Sequence[str],
    *,
    provision: bool = False
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_dir(spark, "tables"))
    if provision:
        warehouse.provision()
    import_history(Dataset(spark, data_dir), warehouse, datatypes)
    return warehouse


def _quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(spark, new_scratch_dir(spark, "quarantine"))


def _count_rows_by_day(
    warehouse: Warehouse, datatypes: Sequence[str], count_col: str
) -> DataFrame:
    return (
        warehouse.read(*datatypes)
        .groupBy(*_DAY_KEYS)
        .agg(F.count("*").alias(count_col))
    )


def _combine_counts(keys: Sequence[str], *daily_counts: DataFrame) -> DataFrame:
    count_cols = [counts.columns[-1] for counts in daily_counts]
    return (
        union_all(daily_counts)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .fillna(0)
    )


def _list_column_names(warehouse: Warehouse) -> DataFrame:
    tables = warehouse.tables()
    table_columns = run_concurrently(
        warehouse.spark, [table.stored_columns for table in tables.values()]
    )
    map_args = [
        F.lit(text)
        for name, columns in zip(tables, table_columns)
        for text in (name, ",".join(columns))
    ]
    exploded = F.explode(F.create_map(*map_args)).alias("table_name", "column_names")
    return warehouse.spark.range(1, numPartitions=1).select(exploded)
