"""Micro-batch processor for the book channel: converts messages into level and factor rows.

The state carried between batches is each instrument's full order book, last factor timestamp,
and last seen message number. Books are restored as opening messages that sort before the next
batch's messages, so streaming uses the same operators as the batch backfill.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.config import BOOK_DEPTH, FACTOR_INTERVAL, INSTRUMENT
from tapeloom.functions.times import micros_between
from tapeloom.operators.book_replay import slice_messages
from tapeloom.operators.book_state import (
    BOOK_ROW_SCHEMA,
    OPENING_MSG_NO,
    to_opening_messages,
    build_final_books,
    compute_message_bounds,
    merge_message_bounds,
)
from tapeloom.operators.normalize import (
    BOOK_DATATYPES,
    compute_book_factors,
    to_level_rows,
    lowercase_exchange,
    filter_symbols,
    replay_for_datatypes,
)
from tapeloom.operators.screening import filter_rejected, validate_messages
from tapeloom.operators.slices import SLICE_COL, Slices
from tapeloom.operators.throttle import throttle
from tapeloom.runtime import (
    cached,
    fits_broadcast,
    broadcast_if_small,
    materialize,
    run_concurrently,
    union_all,
)
from tapeloom.sources.bus import Bus
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming.runner import MicroBatch

_POSITIONS_SCHEMA = {
    "seen_exchange": "string",
    "seen_symbol": "string",
    "seen_no": "bigint",
    "last_factor_ts": "timestamp",
}

# Name of the state saved last in each micro-batch.
POSITIONS_STATE = "positions"


@dataclass(frozen=True)
class BookBatchProcessor:
    """Converts batches of stamped book messages to ``datatypes`` rows and writes them to a destination."""

    destination: Warehouse | Bus
    quarantine: Quarantine
    symbols: Sequence[str] | None = None
    datatypes: Sequence[str] = BOOK_DATATYPES
    depth: int = BOOK_DEPTH
    interval: int = FACTOR_INTERVAL

    def __call__(self, batch: MicroBatch) -> None:
        positions = batch.previous_state(POSITIONS_STATE, _POSITIONS_SCHEMA)
        join_condition = F.expr(
            "lower(exchange) = seen_exchange and symbol = seen_symbol"
        )
        lookup = (
            F.broadcast(positions)
            if batch.number and fits_broadcast(positions)
            else positions
        )
        joined = filter_symbols(batch.rows, self.symbols).join(
            lookup, join_condition, "left"
        )
        opening_messages = to_opening_messages(
            batch.previous_state("books", BOOK_ROW_SCHEMA)
        )
        in_order = union_all(
            [joined.filter("seen_no is null or msg_no > seen_no"), opening_messages]
        )
        messages = lowercase_exchange(in_order).filter(
            F.col("exchange").isin(*self.destination.exchanges)
        )
        slices = slice_messages(messages)
        # All downstream steps need the snapshot and last-message positions, so compute them in one scan.
        slice_bounds = materialize(
            compute_message_bounds(slices.label(messages), SLICE_COL)
        )
        instrument_bounds = broadcast_if_small(merge_message_bounds(slice_bounds))
        tasks = [
            partial(self._write_rows, batch, messages, slices, slice_bounds),
            partial(
                self._set_aside,
                batch,
                in_order,
                joined.filter("msg_no <= seen_no"),
                instrument_bounds,
            ),
            lambda: batch.save_state(
                "books", build_final_books(messages, instrument_bounds)
            ),
        ]
        factors, *_ = run_concurrently(batch.spark, tasks)
        batch.save_state(POSITIONS_STATE, _advanced(positions, slice_bounds, factors))

    def _write_rows(
        self, batch: MicroBatch, messages: DataFrame, slices: Slices, marks: DataFrame
    ) -> DataFrame | None:
        """Write each configured datatype and return the factor rows, or None if factors are disabled."""
        replayed = replay_for_datatypes(
            messages, self.datatypes, self.depth, slices, marks
        )
        if list(self.datatypes) == ["factors"]:
            # Cache only the candidates: throttling reads them up to three times, and nothing else needs the levels.
            with cached(self._factor_candidates(replayed)) as candidates:
                return self._write_factors(batch, candidates, slices)
        with cached(replayed) as books:
            writers = {
                "l2": lambda: self.destination.write(
                    "l2", to_level_rows(books), batch.load
                ),
                "factors": lambda: self._write_factors(
                    batch, self._factor_candidates(books), slices
                ),
            }
            results = run_concurrently(
                batch.spark, [writers[datatype] for datatype in self.datatypes]
            )
        return dict(zip(self.datatypes, results)).get("factors")

    def _factor_candidates(self, books: DataFrame) -> DataFrame:
        """Compute factor rows, dropping those less than ``interval`` after the last one from previous batches."""
        elapsed_micros = micros_between("last_factor_ts", "receipt_ts")
        candidates = compute_book_factors(books).filter(
            F.coalesce(elapsed_micros >= self.interval, F.lit(True))
        )
        return candidates.drop("last_factor_ts", "bid_volume_5", "ask_volume_5")

    def _write_factors(
        self, batch: MicroBatch, candidates: DataFrame, slices: Slices
    ) -> DataFrame:
        throttled = materialize(
            throttle(candidates, slices, "receipt_ts", self.interval, arranged=True)
        )
        self.destination.write("factors", throttled, batch.load)
        return throttled

    def _set_aside(
        self,
        batch: MicroBatch,
        in_order: DataFrame,
        out_of_order: DataFrame,
        marks: DataFrame,
    ) -> None:
        """Quarantine invalid and out-of-order messages.

        A message that arrives after a later one for the same instrument can no longer be applied.
        """
        rejects = filter_rejected(
            validate_messages(in_order, "book", self.destination.exchanges, marks)
        )
        rejects = rejects.filter(F.col("msg_no") != OPENING_MSG_NO)
        if "l2" not in self.datatypes:
            rejects = rejects.filter("reason != 'missing_timestamp'")
        late_messages = out_of_order.withColumn("reason", F.lit("out_of_order"))
        self.quarantine.messages("book").append(
            union_all([rejects, late_messages]), batch.load
        )


def _advanced(
    positions: DataFrame, marks: DataFrame, factors: DataFrame | None
) -> DataFrame:
    all_positions = positions.union(
        marks.selectExpr(*INSTRUMENT, "last_msg_no", "null")
    )
    if factors is not None:
        all_positions = all_positions.union(
            factors.select(*INSTRUMENT, "msg_no", "receipt_ts")
        )
    max_exprs = [F.max(name).alias(name) for name in ("seen_no", "last_factor_ts")]
    return all_positions.groupBy("seen_exchange", "seen_symbol").agg(*max_exprs)
