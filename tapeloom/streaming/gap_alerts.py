"""Alerts for sequence number gaps in book messages.

Gaps are normal in the stored level rows, because updates deep in the book are filtered out. Only the
raw stream shows which messages are actually missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.market import sequence_step
from tapeloom.functions.times import micros_between
from tapeloom.operators.book_replay import slice_messages
from tapeloom.operators.normalize import with_timestamps
from tapeloom.operators.slices import previous_row
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.table import Table, partition_by_day
from tapeloom.streaming.ordered import start_ordered_stream
from tapeloom.streaming.runner import MicroBatch, LiveTable, Run

_MESSAGE_SCHEMA = {
    "exchange": "string",
    "symbol": "string",
    "msg_no": "bigint",
    "seq_id": "bigint",
    "receipt_ts": "timestamp",
}

ALERT_SCHEMA = {
    "msg_no": "bigint",
    "exchange": "string",
    "symbol": "string",
    "seq_id": "bigint",
    "prev_seq_id": "bigint",
    "gap_size": "bigint",
    "receipt_ts": "timestamp",
}


def keep_gap_alerts(
    feed: Dataset, path: str, run: Run, max_pause: int = STALE_AFTER
) -> LiveTable:
    """Append an alert for each gap in an instrument's sequence, unless it follows a pause of ``max_pause`` or more.

    Each instrument's last message is saved as state, so gaps across batch boundaries are detected too.
    ``gap_size`` is null if it overflows a bigint.
    """
    table = Table(
        feed.spark,
        path,
        ALERT_SCHEMA,
        partition_by_day("receipt_ts", "receipt_date"),
        [*INSTRUMENT, "msg_no"],
    )
    message_cols = ["msg_no", "seq_id", "receipt_ts"]

    def detect_gaps(messages: DataFrame) -> DataFrame:
        return (
            slice_messages(messages)
            .running(messages, previous=previous_row(*message_cols))
            .withColumn("prev_seq_id", F.col("previous.seq_id"))
            .withColumn("gap_size", F.try_subtract("seq_id", "prev_seq_id"))
            .filter(F.col("is_new") & (sequence_step("prev_seq_id", "seq_id") > 1))
            .filter(micros_between("previous.receipt_ts", "receipt_ts") < max_pause)
        )

    def process_batch(batch: MicroBatch) -> None:
        previous_df = batch.previous_state("last_messages", _MESSAGE_SCHEMA).withColumn(
            "is_new", F.lit(False)
        )
        new_df = (
            with_timestamps(batch.rows)
            .withColumnRenamed("sequence_number", "seq_id")
            .select(*_MESSAGE_SCHEMA)
        )
        messages = new_df.withColumn("is_new", F.lit(True)).unionByName(previous_df)
        last_messages = messages.groupBy(*INSTRUMENT).agg(
            F.max(F.struct(*message_cols)).alias("last")
        )
        table.append(detect_gaps(messages), batch.load)
        batch.save_state("last_messages", last_messages.select(*INSTRUMENT, "last.*"))

    query = start_ordered_stream(feed, "book", process_batch, run, "last_messages")
    return LiveTable(query, lambda: table.read().select(*ALERT_SCHEMA))
