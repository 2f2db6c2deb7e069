"""Quarantine tables that store rejected records in full, with the rejection reason, for repair and replay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapeloom.config import DATATYPES
from tapeloom.schemas import (
    DELIVERY_SCHEMA,
    ENVELOPE_SCHEMA,
    RAW_SCHEMAS,
    RECORDED_LINE_SCHEMA,
    Schema,
)
from tapeloom.sources.table import Table, partition_by_column


@dataclass(frozen=True)
class Quarantine:
    """A directory with one table per input type, each partitioned by rejection reason."""

    spark: SparkSession
    root: str

    def messages(self, channel: str) -> Table:
        """Return the table of rejected messages for one feed channel."""
        return self._table(
            channel, {**RAW_SCHEMAS[channel], "reason": "string"}, "reason"
        )

    def lines(self) -> Table:
        """Return the table of recorded lines that failed to parse."""
        return self._table(
            "lines", {**RECORDED_LINE_SCHEMA, "status": "string"}, "status"
        )

    def unrouted(self, datatype: str) -> Table:
        """Return the table of rows that could not be routed to a topic."""
        return self._table(
            f"unrouted/{datatype}", {**ENVELOPE_SCHEMA, "reason": "string"}, "reason"
        )

    def dead_letters(self, datatypes: Sequence[str] = DATATYPES) -> Table:
        """Return the dead-letter table for deliveries rejected while loading ``datatypes``."""
        schema = {**DELIVERY_SCHEMA, "reason": "string", "bad_field": "string"}
        return self._table(f"dead_letters/{'-'.join(datatypes)}", schema, "reason")

    def _table(self, name: str, schema: Schema, reason_col: str) -> Table:
        """Return a table with rebalanced writes: rejects are usually rare, but one reason can affect most of a feed."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition_by_column(reason_col, "string"),
            rebalance=True,
        )
