"""Readers for an input directory containing the raw feed, bus deliveries and exported tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.config import BATCH_BYTES, CHANNELS, EXCHANGES, table_name
from tapeloom.runtime import union_all
from tapeloom.schemas import (
    DELIVERY_SCHEMA,
    RAW_SCHEMAS,
    RECORDED_LINE_SCHEMA,
    STORED_SCHEMAS,
    Schema,
    to_ddl,
)
from tapeloom.sources.files import literal_path, stream_options
from tapeloom.sources.warehouse import union_history_scans


@dataclass(frozen=True)
class Dataset:
    """A read-only directory in which each input is a file or subdirectory named ``<name>.parquet``.

    The names are ``raw_book``, ``raw_trades``, ``raw_ticker``, ``feed_lines``, ``bus_messages`` and
    the warehouse table names. A job requires only the inputs it reads. With another ``file_format``,
    such as ``json`` or ``orc``, the extension changes to match, and schema violations raise an error.
    """

    spark: SparkSession
    root: str
    exchanges: Sequence[str] = EXCHANGES
    file_format: str = "parquet"
    stream_options: Mapping[str, str] | None = None

    def streaming(self, **options: str) -> "Dataset":
        """Return a streaming version of this dataset, with file source options such as ``maxBytesPerTrigger``.

        By default, files are processed in modification time order, regardless of age, ``BATCH_BYTES``
        per trigger. Jobs that need messages in arrival order use ``landed_files``.
        """
        return replace(self, stream_options=options)

    def raw(self, channel: str) -> DataFrame:
        """Read the raw messages of one channel."""
        return self._read(f"raw_{channel}", RAW_SCHEMAS[channel])

    def messages(self, channels: Sequence[str] = CHANNELS) -> DataFrame:
        """Union the messages of ``channels``, keeping their common columns and adding ``channel``."""
        common_cols = ["msg_no", "exchange", "symbol", "timestamp", "receipt_timestamp"]
        return union_all(
            self.raw(channel).select(F.lit(channel).alias("channel"), *common_cols)
            for channel in channels
        )

    def recorded_lines(self) -> DataFrame:
        """Read the numbered text lines of a feed recording."""
        return self._read("feed_lines", RECORDED_LINE_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the messages delivered by the bus."""
        return self._read("bus_messages", DELIVERY_SCHEMA)

    def stored(self, exchange: str, datatype: str) -> DataFrame:
        """Read one exported warehouse table."""
        return self._read(table_name(exchange, datatype), STORED_SCHEMAS[datatype])

    def history(self, datatype: str, *, numbered: bool = False) -> DataFrame:
        """Read one datatype's history across all exchanges, in the format that reports and models expect."""
        scans = {
            exchange: self.stored(exchange, datatype) for exchange in self.exchanges
        }
        return union_history_scans(scans, numbered and self.file_format == "parquet")

    @property
    def batch_bytes(self) -> int:
        """The maximum input size per micro-batch, in bytes."""
        return int((self.stream_options or {}).get("maxBytesPerTrigger", BATCH_BYTES))

    def landed_files(self, channel: str) -> DataFrame:
        """Stream the ``path`` and ``length`` of a channel's files. Each micro-batch includes all new files."""
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.spark.readStream.option(
            "maxFileAge", stream_options(self.stream_options)["maxFileAge"]
        )
        return reader.load(
            self._pattern(f"raw_{channel}"), "binaryFile", schema_ddl
        ).select("path", "length")

    def raw_files(self, channel: str, paths: Sequence[str]) -> DataFrame:
        """Read a channel's messages from the given files as a batch."""
        return self.spark.read.load(
            [literal_path(path) for path in paths],
            **self._reading(RAW_SCHEMAS[channel]),
        )

    def _reading(self, schema: Schema) -> dict[str, str]:
        return {
            "format": self.file_format,
            "schema": to_ddl(schema),
            "mode": "FAILFAST",
        }

    def _pattern(self, name: str) -> str:
        """Build a glob for an input. Streaming sources reject a single file's path but accept a matching glob."""
        return f"{self.root}/{{{name}.{self.file_format}}}"

    def _read(self, name: str, schema: Schema) -> DataFrame:
        if self.stream_options is None:
            return self.spark.read.load(
                f"{self.root}/{name}.{self.file_format}", **self._reading(schema)
            )
        options = stream_options(self.stream_options)
        return self.spark.readStream.load(
            self._pattern(name), **self._reading(schema), **options
        )
