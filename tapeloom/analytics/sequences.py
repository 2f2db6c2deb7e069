"""Exchange sequence number audits. Inputs are book messages with lowercase exchange names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import BOOK_DEPTH, INSTRUMENT
from tapeloom.functions.market import sequence_step
from tapeloom.operators.book_replay import slice_messages, replay
from tapeloom.operators.normalize import produces_level_rows
from tapeloom.operators.slices import before, agg_from_current
from tapeloom.runtime import materialize


def count_sequence_steps(messages: DataFrame) -> DataFrame:
    """Count the steps between successive sequence numbers by type, per instrument.

    A backward step is a restart if the message is a snapshot and an error if it is a delta.
    """
    sequence_numbers = messages.select(
        *INSTRUMENT, "msg_no", "sequence_number", "is_snapshot"
    )
    sequenced_message = F.expr(
        "if(sequence_number is null, null, struct(msg_no, sequence_number))"
    )
    return (
        slice_messages(sequence_numbers)
        .running(sequence_numbers, previous=before(F.max, sequenced_message))
        .withColumn(
            "step", sequence_step("previous.sequence_number", "sequence_number")
        )
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(sequence_number is null) as unnumbered"),
            F.expr("count_if(step = 1) as in_order"),
            F.expr("count_if(step > 1) as gaps"),
            F.expr("count_if(step = 0) as repeats"),
            F.expr("count_if(step < 0 and is_snapshot) as restarts"),
            F.expr("count_if(step < 0 and not is_snapshot) as backward"),
            F.expr(
                "try_cast(sum(if(step > 1, step - 1, 0)) as bigint) as skipped_numbers"
            ),
        )
    )


def classify_sequence_gaps(messages: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Classify the sequence gaps in ingested level rows by cause, per instrument.

    A skipped number is "filtered" if it appears in a message between the two stored messages, and
    "lost" otherwise. Only received messages are scanned, so the cost is independent of gap size.
    """
    slices = slice_messages(messages)
    passthrough_cols = ["sequence_number", "is_snapshot", "timestamp"]
    books = replay(
        messages,
        shown=depth,
        keep=passthrough_cols,
        only="sequence_number is not null",
        slices=slices,
    )
    sequence_numbers = books.select(
        *INSTRUMENT,
        "msg_no",
        "sequence_number",
        produces_level_rows().alias("is_stored"),
    )
    if slices.cuts:
        sequence_numbers = materialize(sequence_numbers)
    stored_message = F.expr(
        "if(is_stored, struct(msg_no, sequence_number as number), null)"
    )
    number_in_gap = "if(sequence_number > low.number and sequence_number < high.number, sequence_number, null)"
    gaps = (
        slices.running(
            sequence_numbers,
            low=before(F.max, stored_message),
            high=agg_from_current(F.min, stored_message),
        )
        .withColumn("step", sequence_step("low.number", "high.number"))
        .filter("step > 1")
        .groupBy(*INSTRUMENT, "high.msg_no", "step")
        .agg(F.expr(f"count(distinct {number_in_gap}) as filtered"))
    )
    return gaps.groupBy(*INSTRUMENT).agg(
        F.count("*").alias("gaps"),
        F.expr("count_if(filtered = step - 1) as filter_only_gaps"),
        F.sum("filtered").alias("filtered_numbers"),
        F.expr("try_cast(sum(step - 1 - filtered) as bigint) as lost_numbers"),
    )
