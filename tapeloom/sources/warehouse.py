"""Warehouse tables: one per exchange and datatype, partitioned by day and clustered by instrument."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import DATATYPES, EXCHANGES, INSTRUMENT, table_name
from tapeloom.functions.times import timestamp_or_now, add_micros, utc_date
from tapeloom.operators.slices import COPY_NO_COL
from tapeloom.runtime import run_concurrently, union_all
from tapeloom.schemas import STORED_SCHEMAS
from tapeloom.sources.table import Load, Table, partition_by_day


def union_history_scans(scans: Mapping[str, DataFrame], numbered: bool) -> DataFrame:
    """Union per-exchange file scans, adding a ``venue`` column with the source table's exchange.

    ``numbered`` adds each row's index within its file, which sliced operators use to distinguish duplicates.
    """
    index_cols = {COPY_NO_COL: F.col("_metadata.row_index")} if numbered else {}
    return union_all(
        df.withColumns({"venue": F.lit(venue), **index_cols})
        for venue, df in scans.items()
    )


def filter_time_range(
    df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter stored rows to ``since < event_ts <= until``. None leaves that side unbounded.

    Also filters on ``event_date``, since Spark does not prune partitions from a timestamp predicate.
    """
    if since is not None:
        start_ts = add_micros(timestamp_or_now(since), 1)
        df = df.filter(
            (F.col("event_ts") >= start_ts)
            & (F.col("event_date") >= utc_date(start_ts))
        )
    if until is not None:
        df = df.filter(
            (F.col("event_ts") <= timestamp_or_now(until))
            & (F.col("event_date") <= utc_date(timestamp_or_now(until)))
        )
    return df


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables for ``exchanges`` under the ``root`` directory."""

    spark: SparkSession
    root: str
    exchanges: Sequence[str] = EXCHANGES

    def table(self, exchange: str, datatype: str) -> Table:
        """Return the table for an exchange and datatype."""
        return Table(
            self.spark,
            f"{self.root}/{table_name(exchange, datatype)}",
            STORED_SCHEMAS[datatype],
            partition_by_day("event_ts", "event_date"),
            cluster_by=[*INSTRUMENT, "event_ts", "receipt_ts"],
        )

    def tables(self, datatypes: Sequence[str] = DATATYPES) -> dict[str, Table]:
        """Return all tables for the given datatypes, keyed by table name."""
        return {
            table_name(exchange, datatype): self.table(exchange, datatype)
            for exchange in self.exchanges
            for datatype in datatypes
        }

    def provision(self, datatypes: Sequence[str] = DATATYPES) -> None:
        """Create the tables that do not exist yet."""
        run_concurrently(
            self.spark, [table.create for table in self.tables(datatypes).values()]
        )

    def clear(self) -> None:
        """Truncate all tables, leaving everything else in the directory untouched."""
        run_concurrently(self.spark, [table.clear for table in self.tables().values()])

    def read(
        self,
        *datatypes: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read a time range from all tables of the given datatypes, including ``event_date`` and ``table_name``."""
        return union_all(
            filter_time_range(table.read(), since, until).withColumn(
                "table_name", F.lit(name)
            )
            for name, table in self.tables(datatypes).items()
        )

    def history(
        self,
        datatype: str,
        *,
        numbered: bool = False,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read a time range of one datatype across all exchanges, as input for reports and models.

        Raises FileNotFoundError if a table is missing, since an empty report could be mistaken for a quiet market.
        """
        tables = {
            exchange: self.table(exchange, datatype) for exchange in self.exchanges
        }
        if missing_paths := [
            table.path for table in tables.values() if not table.exists()
        ]:
            raise FileNotFoundError(
                f"no table at {', '.join(missing_paths)}; provision the warehouse first"
            )
        return union_history_scans(
            {
                name: filter_time_range(table.read(), since, until)
                for name, table in tables.items()
            },
            numbered,
        )

    def register(self) -> None:
        """Register each table as a temporary view of the same name, creating any missing tables.

        The views are defined in SQL text, which Spark re-resolves on every query, so they always
        reflect the current data.
        """
        self.provision()
        for name, table in self.tables().items():
            columns = ", ".join(f"`{column}`" for column in table.schema)
            self.spark.sql(
                f"create or replace temporary view `{name}` as select {columns}, date(event_date) as event_date"
                f" from parquet.`{table.path.replace('`', '``')}`"
            )

    def write(self, datatype: str, df: DataFrame, load: Load | None = None) -> None:
        """Append each row to its exchange's table."""
        self._by_exchange(
            datatype, df, lambda table, exchange_df: table.append(exchange_df, load)
        )

    def replace_days(self, datatype: str, df: DataFrame) -> None:
        """In each exchange's table, overwrite the daily partitions that have incoming rows."""
        self._by_exchange(datatype, df, Table.replace_partitions)

    def _by_exchange(
        self, datatype: str, df: DataFrame, write_fn: Callable[[Table, DataFrame], None]
    ) -> None:
        write_tasks = [
            partial(
                write_fn,
                self.table(exchange, datatype),
                df.filter(F.col("exchange") == exchange),
            )
            for exchange in self.exchanges
        ]
        run_concurrently(self.spark, write_tasks)
