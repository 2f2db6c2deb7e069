"""Run ``foreachBatch`` handlers with the context they need for idempotent retries."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeloom.schemas import Schema
from tapeloom.sources.files import Folder
from tapeloom.sources.table import Load
from tapeloom.streaming.state import StateTables

POLL_SECONDS = 0.02


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a stream.

    ``every`` is an interval such as ``"10 seconds"``. Without it, the stream processes all available
    input and stops. Restarting with the same ``checkpoint`` resumes the stream.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "Run":
        """Return the settings for one of a job's streams, with its own checkpoint subdirectory."""
        return Run(f"{self.checkpoint}/{name}", self.every)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its context. On restart, Spark replays the unfinished batch with the same rows."""

    rows: DataFrame
    number: int
    load: Load
    states: StateTables

    @property
    def spark(self) -> SparkSession:
        """The stream's SparkSession."""
        return self.rows.sparkSession

    def previous_state(self, name: str, schema: Schema) -> DataFrame:
        """Read the state that the previous batch saved under ``name``."""
        return self.states.read(self.spark, name, self.number - 1, schema)

    def save_state(self, name: str, state_df: DataFrame) -> None:
        """Save state for the next batch. A stateful stream must call this in every batch."""
        self.states.write(name, self.number, state_df)


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveTable":
        """Return a view of this table that applies ``transform`` on read."""
        return LiveTable(self.query, lambda: transform(self.read()))

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        await_queries([self.query])
        return self.read()


def start(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``handler``."""
    may_be_retry = Folder(stream.sparkSession, run.checkpoint).exists()
    state_tables = StateTables(f"{run.checkpoint}/tables")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load = Load(f"stream_{query_id}_{batch_id}", is_retry=may_be_retry)
        handler(MicroBatch(batch_df, batch_id, load, state_tables))
        may_be_retry = False

    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def stopping(queries: Sequence[StreamingQuery] = ()) -> Iterator[list[StreamingQuery]]:
    """Yield a mutable list of queries and stop them all on exit, even if the block raises."""
    active_queries = list(queries)
    try:
        yield active_queries
    finally:
        for query in active_queries:
            query.stop()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries) as active_queries:
        while active_queries:
            time.sleep(POLL_SECONDS)
            for query in [query for query in active_queries if not query.isActive]:
                query.awaitTermination()
                active_queries.remove(query)
