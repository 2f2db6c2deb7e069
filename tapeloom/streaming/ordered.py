"""Streams that process messages in ``msg_no`` order, regardless of file order.

With parallel writers, file modification times do not follow message order, so batching by modification
time would reorder messages. Instead, a micro-batch only lists the files that have landed.
Their messages are then processed in *steps*: ``msg_no`` ranges of roughly the feed's batch size. Each step's
filter is pushed down to the scan, and state is saved after each step, so a failure reprocesses at most one.
"""

import time
from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.sources.dataset import Dataset
from tapeloom.sources.table import Load
from tapeloom.streaming.runner import MicroBatch, Run, start

# A micro-batch's plan: the global index of its first step, its step boundaries, and its start time in microseconds.
_PLAN_SCHEMA = {"first_step": "bigint", "cuts": "array<bigint>", "started": "bigint"}


def start_ordered_stream(
    feed: Dataset,
    channel: str,
    handler: Callable[[MicroBatch], None],
    run: Run,
    commit_state_name: str,
) -> StreamingQuery:
    """Start a query that adds ``ingest_ts`` to a channel's messages and passes them to ``handler`` one step at a time.

    A step is committed once ``handler`` has saved the ``commit_state_name`` state, which must be its last action.
    """

    def process_file_batch(batch: MicroBatch) -> None:
        files = batch.rows.collect()
        messages = replace(feed, spark=batch.spark).raw_files(
            channel, [file.path for file in files]
        )
        plan = _plan_steps(
            batch, messages, -(-sum(file.length for file in files) // feed.batch_bytes)
        )
        timestamped_df = messages.withColumn(
            "ingest_ts", F.timestamp_micros(F.lit(plan.started))
        )

        steps = list(enumerate(pairwise([None, *plan.cuts, None]), plan.first_step))
        committed_steps = [
            step_id
            for step_id, _ in steps
            if batch.states.has(batch.spark, commit_state_name, step_id)
        ]
        for step_id, (lower, upper) in steps:
            if step_id > max(committed_steps, default=-1):
                load = Load(f"{batch.load.name}_{step_id}", batch.load.is_retry)
                handler(
                    MicroBatch(
                        _filter_step_messages(timestamped_df, lower, upper),
                        step_id,
                        load,
                        batch.states,
                    )
                )

    return start(feed.landed_files(channel), process_file_batch, run)


def _plan_steps(batch: MicroBatch, messages: DataFrame, num_steps: int) -> Row:
    """Split a micro-batch into steps. The plan is saved before processing so that a retry uses the same steps."""
    if batch.load.is_retry and batch.states.has(batch.spark, "steps", batch.number):
        return batch.states.read(
            batch.spark, "steps", batch.number, _PLAN_SCHEMA
        ).first()
    previous_plan = batch.previous_state("steps", _PLAN_SCHEMA).first()
    boundaries = []
    if num_steps > 1:
        quantiles = F.percentile_approx(
            "msg_no",
            [step / num_steps for step in range(1, num_steps)],
            max(10_000, 10 * num_steps),
        )
        boundaries = sorted(set(messages.agg(quantiles).first()[0] or []))
    first_step = (
        previous_plan.first_step + len(previous_plan.cuts) + 1 if previous_plan else 0
    )
    plan = Row(first_step=first_step, cuts=boundaries, started=time.time_ns() // 1000)
    columns = [
        F.lit(plan[name]).cast(dtype).alias(name)
        for name, dtype in _PLAN_SCHEMA.items()
    ]
    batch.save_state("steps", batch.spark.range(1, numPartitions=1).select(columns))
    return plan


def _filter_step_messages(
    messages: DataFrame, lower: int | None, upper: int | None
) -> DataFrame:
    """Filter messages to ``lower < msg_no <= upper``. The first step also includes those with a null ``msg_no``."""
    if lower is not None:
        messages = messages.filter(F.col("msg_no") > lower)
    if upper is not None:
        messages = messages.filter(
            (F.col("msg_no") <= upper) | F.col("msg_no").isNull()
        )
    return messages
