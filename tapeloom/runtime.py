"""Spark session setup and runtime helpers, including shared scratch space and concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.schemas import Schema

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

BROADCAST_ROWS_SETTING = "spark.tapeloom.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# These settings do not affect query results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints, which accumulate quickly in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write timestamp columns with the statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Coalesce the small partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # This check would prevent restarting a stream that was killed while logging its first batch.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Reuse Python workers and compiled code across streams and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS``, overridden by ``settings``."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tapeloom").config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate results.

    ``spark.checkpoint.dir`` must be set on a cluster; a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tapeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if it is within the row limit.

    Spark would also switch to a broadcast join, but only after shuffling the large side.
    """
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast row limit. Expects a narrow, materialized DataFrame."""
    max_rows = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return rows.count() <= max_rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across jobs and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has too few splits to keep the cores busy.

    Text compresses so well that a single split can take minutes to parse. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"cast(null as {sql_type}) as `{name}`" for name, sql_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
