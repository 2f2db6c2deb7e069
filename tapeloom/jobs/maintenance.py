"""Table maintenance jobs: importing history, merging late-arriving rows, deduplicating and archiving."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.matching import count_occurrences
from tapeloom.operators.routing import decode, build_routes
from tapeloom.operators.screening import filter_accepted, filter_rejected
from tapeloom.runtime import materialize, run_concurrently, union_all
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.table import NULL_PARTITION, Load, Table
from tapeloom.sources.warehouse import Warehouse


def import_history(
    export: Dataset, warehouse: Warehouse, datatypes: Sequence[str]
) -> None:
    """Append exported tables to the warehouse tables of the same name, unchanged and including duplicates.

    Re-importing the same directory is idempotent: it adds only the data that is still missing.
    """

    def import_table(exchange: str, datatype: str) -> None:
        exported_df = export.stored(exchange, datatype)
        warehouse.table(exchange, datatype).append(
            exported_df, Load.of_input("history", exported_df)
        )

    routes = build_routes(warehouse.exchanges, datatypes).values()
    run_concurrently(
        warehouse.spark, [partial(import_table, *route) for route in routes]
    )


def merge_missing(
    deliveries: DataFrame,
    warehouse: Warehouse,
    quarantine: Quarantine,
    datatype: str = "trades",
) -> DataFrame:
    """Deduplicate replayed records of ``datatype`` and insert those missing from their target table.

    Rows have no primary key, so they are matched on all columns. Only the affected date partitions are
    read, and existing data is never rewritten. Returns the inserted rows with their ``table_name``.
    """
    tables = warehouse.tables([datatype])
    matching_deliveries = deliveries.filter(
        F.col("topic").isin(*build_routes(warehouse.exchanges, [datatype]))
    )
    decoded_df = materialize(
        decode(matching_deliveries, warehouse.exchanges, [datatype])
    )

    def insert_missing(name: str, table: Table) -> DataFrame:
        table.recover()
        candidates = filter_accepted(decoded_df).filter(F.col("table_name") == name)
        counts = count_occurrences(
            candidates, table.read_partitions_of(candidates), list(table.schema)
        )
        missing_df = materialize(counts.filter("stored = 0").select(*table.schema))
        table.append(missing_df)
        return missing_df.withColumn("table_name", F.lit(name))

    load = Load.of_input("merge", deliveries)
    write_dead_letters = partial(
        quarantine.dead_letters([datatype]).append, filter_rejected(decoded_df), load
    )
    _, *inserted_dfs = run_concurrently(
        warehouse.spark,
        [
            write_dead_letters,
            *(partial(insert_missing, *pair) for pair in tables.items()),
        ],
    )
    return union_all(inserted_dfs)


def compact(
    warehouse: Warehouse,
    datatypes: Sequence[str],
    days: Sequence[date] | None = None,
    days_per_step: int = 7,
) -> None:
    """Deduplicate the given date partitions (all by default) and compact them into a few clustered files.

    Partitions are processed in batches of ``days_per_step``, which limits both the size of the staged
    data and the work lost if the job is interrupted.
    """

    def compact_table(table: Table) -> None:
        table.recover()
        partitions = (
            table.partitions() if days is None else [day.isoformat() for day in days]
        )
        for start in range(0, len(partitions), days_per_step):
            table.deduplicate(partitions[start : start + days_per_step])

    tables = warehouse.tables(datatypes).values()
    run_concurrently(
        warehouse.spark, [partial(compact_table, table) for table in tables]
    )


def archive_days(warehouse: Warehouse, archive: Warehouse, cutoff_date: date) -> None:
    """Move all date partitions before ``cutoff_date`` to the archive, which must be on the same file system.

    Files are moved directly, so no rows are read or rewritten. The null partition is never archived.
    Rerunning adds late-arriving rows to already archived partitions and completes an interrupted run.
    """

    def archive_partitions(source: Table, target: Table) -> None:
        source.recover()
        target.recover()
        for partition in source.partitions():
            if (
                partition != NULL_PARTITION
                and date.fromisoformat(partition) < cutoff_date
            ):
                source.move_partition(partition, target)

    archive.provision()
    table_pairs = [
        (table, archive.tables()[name]) for name, table in warehouse.tables().items()
    ]
    run_concurrently(
        warehouse.spark, [partial(archive_partitions, *pair) for pair in table_pairs]
    )
