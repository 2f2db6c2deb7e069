"""Intermediate tables stored in a directory shared by all executors."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.runtime import new_scratch_dir
from tapeloom.sources.files import Folder

# Enabled during table writes to clean up shuffle files on completion and force skew join optimization.
_SPARK_CONFIG_FLAGS = [
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
]


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` for one run of one operator.

    Unlike a checkpoint, a table is compressed by column, and later steps read only the columns they need.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_scratch_dir(spark, name))
        self._tables: list[DataFrame] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        path = f"{self._folder.path}/{len(self._tables)}"
        original_conf = {
            flag: self._spark.conf.get(flag) for flag in _SPARK_CONFIG_FLAGS
        }
        try:
            for flag in _SPARK_CONFIG_FLAGS:
                self._spark.conf.set(flag, "true")
            df.write.parquet(path, compression="zstd")
        finally:
            for flag, value in original_conf.items():
                self._spark.conf.set(flag, value)
        self._tables.append(self._spark.read.schema(df.schema).parquet(path))
        return self._tables[-1]

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and delete all intermediate tables."""
        result_df = self.table(df)
        self.drop(*self._tables[:-1])
        return result_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables created by ``table``. They must not be read afterwards."""
        for index, materialized in enumerate(self._tables):
            if any(materialized is table for table in tables):
                self._folder.remove(str(index))
