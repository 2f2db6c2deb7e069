"""Deduplicate the bus's at-least-once deliveries into a table with one row per message.

A redelivery can arrive at any time, so keyed state would have to retain every ID indefinitely. The target
table already stores them. All deliveries of a message share its publish timestamp, so a batch only needs to
check the IDs in the hourly partitions it touches. This also makes batch retries idempotent.
"""

from pyspark.sql import DataFrame

from tapeloom.schemas import DELIVERY_SCHEMA
from tapeloom.sources.table import Table, partition_by_hour
from tapeloom.streaming.runner import MicroBatch, LiveTable, Run, start


def keep_distinct_messages(deliveries: DataFrame, path: str, run: Run) -> LiveTable:
    """Append each message exactly once, regardless of duplicate or late deliveries."""
    partitioning = partition_by_hour("publish_ts", "publish_hour")
    table = Table(
        deliveries.sparkSession,
        path,
        DELIVERY_SCHEMA,
        partitioning,
        cluster_by=["message_id"],
    )

    def append_new_messages(batch: MicroBatch) -> None:
        existing_df = table.read_partitions_of(batch.rows)
        table.append(
            batch.rows.dropDuplicates(["message_id"]).join(
                existing_df, "message_id", "left_anti"
            )
        )

    return LiveTable(
        start(deliveries, append_new_messages, run),
        lambda: table.read().select(*DELIVERY_SCHEMA),
    )
