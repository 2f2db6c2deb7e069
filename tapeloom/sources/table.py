"""A Parquet table with an explicit schema and fault-tolerant writes.

Data is stored in plain Hive-style partitions that any engine can read. A table supports only one
writer at a time.
"""

import hashlib
import posixpath
import random
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import HOUR
from tapeloom.functions.times import interval_index, utc_date
from tapeloom.runtime import cached, empty_dataframe
from tapeloom.schemas import Schema, to_ddl
from tapeloom.sources.files import Folder, literal_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Readers skip names that start with an underscore or a dot.
VISIBLE_GLOB = "[^_.]*"
STAGING_DIR = "_staging"
READY_MARKER = "_READY"
FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and type, and the expression that derives its value."""

    name: str
    kind: str
    value: Callable[[], Column]


def partition_by_column(name: str, sql_type: str) -> Partitioning:
    """Partition by an existing table column."""
    return Partitioning(name, sql_type, lambda: F.col(name))


def partition_by_day(time: str, name: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(name, "date", lambda: utc_date(time))


def partition_by_hour(time: str, name: str) -> Partitioning:
    """Partition by a timestamp column's hour, counted from the epoch."""
    return Partitioning(name, "bigint", lambda: interval_index(time, HOUR))


@dataclass(frozen=True)
class Load:
    """The idempotency key of an append, and whether an earlier attempt may have partially written it."""

    name: str
    is_retry: bool = True

    @classmethod
    def of_input(cls, job_name: str, df: DataFrame) -> "Load":
        """Create a load keyed by the job name and the input directory of ``df``, falling back to a content hash.

        Rerunning the job on the same directory appends only missing rows. A different directory is a new load.
        """
        input_dirs = [posixpath.dirname(path) for path in df.inputFiles()]
        content_hash = F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
        source_id = (
            posixpath.commonpath(input_dirs)
            if input_dirs
            else str(df.agg(content_hash).first()[0])
        )
        return cls(f"{job_name}_{hashlib.sha256(source_id.encode()).hexdigest()[:16]}")


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``.

    Writes are range-partitioned and sorted by ``cluster_by``, so file ranges overlap only at their boundaries,
    enabling data skipping. The last clustering column should be granular enough to split a high-volume instrument.
    Without clustering, writes keep the input partitioning or, with ``rebalance``, produce evenly sized files.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()
    rebalance: bool = False

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._folder().exists()

    def create(self) -> None:
        """Write a zero-row file to record the schema and partitioning, unless the table already has files."""
        if not self._folder().find(VISIBLE_GLOB):
            partition_suffix = (
                f"/{self.partitioning.name}={NULL_PARTITION}"
                if self.partitioning
                else ""
            )
            empty_df = empty_dataframe(self.spark, self.schema).drop(
                *self._partition_columns()
            )
            _create_writer(empty_df).mode("append").parquet(
                self.path + partition_suffix
            )

    def read(self) -> DataFrame:
        """Read all rows, including the partition column. The result is empty if the table does not exist."""
        return self._scan([self.path] if self.exists() else [])

    def partitions(self) -> list[str]:
        """List the table's partition values as strings, with ``NULL_PARTITION`` for null."""
        return [
            path.rpartition("=")[2]
            for path in self._folder().find(f"{self.partitioning.name}=*")
        ]

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing any others."""
        partition_dirs = [
            self._folder(f"{self.partitioning.name}={partition}")
            for partition in set(partitions)
        ]
        return self._scan(
            [directory.path for directory in partition_dirs if directory.exists()]
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return [
            row[0]
            for row in df.select(_format_partition_value(self.partitioning.value()))
            .distinct()
            .collect()
        ]

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``df`` map to."""
        return self.read_partitions(self.partitions_of(df) if self.exists() else [])

    def stored_columns(self) -> list[str]:
        """Return the column names in the table's files, excluding the partition column."""
        return (
            self.spark.read.parquet(self.path).drop(*self._partition_columns()).columns
        )

    def files_of(self, load: Load, partition: str = "*") -> list[str]:
        """List the files written by ``load``, optionally limited to one partition."""
        partition_prefix = (
            f"{self.partitioning.name}={partition}/" if self.partitioning else ""
        )
        return self._folder().find(f"{partition_prefix}{load.name}-*")

    def unwritten(
        self, df: DataFrame, load: Load | None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Conform ``df`` to the table schema and exclude rows written by earlier attempts at ``load``.

        A load's files are prefixed with its name, so only those are read. Rows are compared on all columns,
        or on ``keys`` if given, which must be unique within ``df``.
        """
        conformed_df = self._fitted(df)
        if not (load and load.is_retry and (files := self.files_of(load))):
            return conformed_df
        if not keys:
            return conformed_df.exceptAll(self._scan(files))
        written_keys = self._scan(files).select(F.struct(*keys).alias("_key"))
        return conformed_df.join(
            written_keys, F.struct(*keys) == F.col("_key"), "left_anti"
        )

    def append(
        self, df: DataFrame, load: Load | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Append the ``unwritten`` rows. Passing a ``load`` makes the call idempotent."""
        self.recover()
        writer = self._arranged(self.unwritten(df, load, keys))
        writer.option("mapreduce.output.basename", load.name if load else "part").mode(
            "append"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        self._replace(df)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from this table. Call ``recover`` before reading those rows.

        Spark deletes a partition before moving its replacement in. A crash between the two steps would
        lose data, so the rows are staged first and the next writer can finish from the staged copy.
        """
        self._rewrite(df, distinct=False)

    def deduplicate(self, partitions: Sequence[str]) -> None:
        """Remove duplicate rows from the given partitions. Clustering and deduplication share one shuffle."""
        self.recover()
        self._rewrite(self.read_partitions(partitions), distinct=True)

    def move_partition(self, partition: str, target: "Table") -> None:
        """Move a partition's files to a table with the same layout on the same file system.

        Each move is a rename, so every row is in exactly one of the two tables even if this is interrupted.
        """
        partition_dir = f"{self.partitioning.name}={partition}"
        if target._folder(partition_dir).exists():
            for path in self._folder(partition_dir).find(VISIBLE_GLOB):
                target._folder(partition_dir).take(path)
        else:
            target._folder().take(self._folder(partition_dir).path)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging its rows."""
        for marker in self._folder(STAGING_DIR).find(f"*/{READY_MARKER}"):
            staged_dir = Folder(self.spark, marker.removesuffix(f"/{READY_MARKER}"))
            if not staged_dir.find(FINISHED_MARKER):
                self._replace_from(staged_dir.path)
                staged_dir.mark(FINISHED_MARKER)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys`` by rewriting the affected partitions.

        A key must not move between partitions. For frequent, small updates use a ``ChangeLog``.
        """
        if not self.exists():
            self.rewrite_partitions(df)
            return
        self.recover()
        with cached(self._fitted(df)) as updates_df:
            unchanged_df = self.read_partitions_of(updates_df).join(
                updates_df, list(keys), "left_anti"
            )
            self.rewrite_partitions(unchanged_df.unionByName(updates_df))

    def clear(self) -> None:
        """Truncate a partitioned table. Raise ``ValueError`` if its directory has visible non-partition entries."""
        partitions = self._folder().find(f"{self.partitioning.name}=*")
        if unexpected_paths := sorted(
            set(self._folder().find(VISIBLE_GLOB)) - set(partitions)
        ):
            raise ValueError(
                f"{unexpected_paths[0]} is no partition of the table, so it is not cleared"
            )
        writer = self._arranged(self._fitted(empty_dataframe(self.spark, self.schema)))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        self.create()

    def _folder(self, *segments: str) -> Folder:
        return Folder(self.spark, "/".join([self.path, *segments]))

    def _partition_columns(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema by name, dropping extra columns and filling missing ones with nulls."""
        input_cols = {name: f"`{name}`" for name in df.columns}
        conformed_df = df.selectExpr(
            *[
                f"cast({input_cols.get(name, 'null')} as {sql_type}) as `{name}`"
                for name, sql_type in self.schema.items()
            ]
        )
        if self.partitioning:
            return conformed_df.withColumn(
                self.partitioning.name, self.partitioning.value()
            )
        return conformed_df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = dict(self.schema)
        if self.partitioning:
            schema[self.partitioning.name] = self.partitioning.kind
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).select(*schema)

    def _arranged(
        self, conformed_df: DataFrame, distinct: bool = False
    ) -> DataFrameWriter:
        partition_cols = self._partition_columns()
        sort_cols = [*partition_cols, *self.cluster_by]
        df = (
            conformed_df.repartitionByRange(*sort_cols)
            if self.cluster_by
            else conformed_df
        )
        df = df.distinct() if distinct else df
        if self.cluster_by:
            df = df.sortWithinPartitions(*sort_cols)
        elif self.rebalance:
            df = df.hint("rebalance", *partition_cols)
        return _create_writer(df).partitionBy(*partition_cols)

    def _rewrite(self, df: DataFrame, distinct: bool) -> None:
        staging_dir = self._folder(STAGING_DIR)
        rewrite_id = uuid.uuid4().hex
        _create_writer(self._fitted(df)).parquet(f"{staging_dir.path}/{rewrite_id}")
        staging_dir.mark(f"{rewrite_id}/{READY_MARKER}")
        self._replace_from(f"{staging_dir.path}/{rewrite_id}", distinct)
        staging_dir.remove(f"{rewrite_id}/{READY_MARKER}")
        staging_dir.remove(rewrite_id)

    def _replace(self, df: DataFrame, distinct: bool = False) -> None:
        writer = self._arranged(self._fitted(df), distinct)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _replace_from(self, staged_path: str, distinct: bool = False) -> None:
        self._replace(
            self.spark.read.schema(to_ddl(self.schema)).parquet(staged_path), distinct
        )


def _format_partition_value(partition_col: Column) -> Column:
    return F.coalesce(partition_col.cast("string"), F.lit(NULL_PARTITION))


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with its own temporary directory, so it never commits task files left by a crashed job."""
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    return df.write.options(
        **{
            "mapreduce.job.application.attempt.id": str(attempt_id),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
    )
