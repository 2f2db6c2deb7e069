"""A file-based message bus with one directory of JSON messages per topic.

Each topic has a single consumer. Spark archives source files after committing them, so each trigger
lists only the backlog.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import DATATYPES, EXCHANGES
from tapeloom.operators.routing import to_envelopes
from tapeloom.operators.screening import filter_accepted, filter_rejected
from tapeloom.runtime import union_all
from tapeloom.schemas import ENVELOPE_SCHEMA, to_ddl
from tapeloom.sources.files import Folder, stream_options
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.table import Load, Partitioning, Table

# Keep the topic column in the data files so a reader can start before any partition directory exists.
_TOPIC_PARTITIONING = Partitioning("topic_name", "string", lambda: F.col("topic"))


@dataclass(frozen=True)
class Bus:
    """Topics for ``exchanges`` stored under ``root``, grouped by datatype to isolate writers."""

    spark: SparkSession
    root: str
    quarantine: Quarantine
    exchanges: Sequence[str] = EXCHANGES

    def publish(self, datatype: str, df: DataFrame, load: Load | None = None) -> None:
        """Publish timestamped rows to their topics and quarantine unroutable rows."""
        self.quarantine.unrouted(datatype).append(
            filter_rejected(to_envelopes(df, datatype, self.exchanges)), load
        )
        if datatype in DATATYPES:
            self.write(datatype, df, load)

    def write(self, datatype: str, df: DataFrame, load: Load | None = None) -> None:
        """Publish timestamped rows of a known datatype whose exchanges have already been validated."""
        envelopes = filter_accepted(to_envelopes(df, datatype, self.exchanges))
        # Check the live topics before the archive so a file archived concurrently is not missed in both.
        for table in (self._topics(datatype), self._consumed(datatype)):
            envelopes = table.unwritten(envelopes, load)
        self._topics(datatype).append(
            envelopes, load and Load(load.name, is_retry=False)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far, including archived ones."""
        tables = [
            get_table(datatype)
            for get_table in (self._topics, self._consumed)
            for datatype in DATATYPES
        ]
        return union_all(table.read() for table in tables).select(*ENVELOPE_SCHEMA)

    def stream(
        self, datatype: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream messages from one datatype's topics as they are published."""
        path = self._topics(datatype).path
        Folder(self.spark, path).create()
        reader = self.spark.readStream.schema(to_ddl(ENVELOPE_SCHEMA)).options(
            **stream_options(options)
        )
        archiving_reader = reader.options(
            cleanSource="archive", sourceArchiveDir=self._archive
        )
        return archiving_reader.parquet(path, recursiveFileLookup=True)

    @property
    def _archive(self) -> str:
        return f"{self.root}/consumed"

    def _consumed(self, datatype: str) -> Table:
        """Return the table of archived messages. Spark preserves each file's full path under the archive."""
        topics = self._topics(datatype)
        return replace(
            topics, path=self._archive + Folder(self.spark, topics.path).absolute()
        )

    def _topics(self, datatype: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{datatype}", ENVELOPE_SCHEMA, _TOPIC_PARTITIONING
        )
