"""Streaming state stored as tables, with one version per micro-batch.

Spark's keyed state would shuffle all of a key's rows to a single task. Storing state in tables lets a batch
use the sliced operators instead, which matters when a stream catches up on a high-volume instrument.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeloom.runtime import empty_dataframe
from tapeloom.schemas import Schema, to_ddl
from tapeloom.sources.files import Folder
from tapeloom.sources.table import READY_MARKER

# A retry of batch N reads version N - 1, so versions N and N + 1 must not overwrite it.
NUM_SLOTS = 3


@dataclass(frozen=True)
class StateTables:
    """Versioned state for one stream. Versions rotate through fixed slots, so they do not accumulate across runs."""

    root: str

    def has(self, spark: SparkSession, name: str, version: int) -> bool:
        """Return whether the version was committed and still exists."""
        return bool(self._slot(spark, name, version).find(f"{READY_MARKER}-{version}"))

    def read(
        self, spark: SparkSession, name: str, version: int, schema: Schema
    ) -> DataFrame:
        """Read a committed version. A negative version returns an empty DataFrame."""
        if version < 0:
            return empty_dataframe(spark, schema)
        if not self.has(spark, name, version):
            raise RuntimeError(
                f"{self.root} has no {name} of batch {version}; is it another job's checkpoint?"
            )
        return spark.read.schema(to_ddl(schema)).parquet(
            self._slot(spark, name, version).path
        )

    def write(self, name: str, version: int, df: DataFrame) -> None:
        """Write and commit a version, overwriting the oldest one."""
        slot = self._slot(df.sparkSession, name, version)
        df.write.mode("overwrite").parquet(slot.path)
        slot.mark(f"{READY_MARKER}-{version}")

    def _slot(self, spark: SparkSession, name: str, version: int) -> Folder:
        return Folder(spark, f"{self.root}/{name}/slot-{version % NUM_SLOTS}")
