"""End-of-day snapshots of each instrument's full order book, used as starting points for replays."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.config import INSTRUMENT
from tapeloom.functions.levels import best_price_sort_key
from tapeloom.functions.times import from_epoch, utc_date
from tapeloom.operators.book_state import to_opening_messages, build_segment_end_books
from tapeloom.operators.normalize import lowercase_exchange
from tapeloom.runtime import broadcast_if_small, union_all
from tapeloom.sources.table import Table, partition_by_column

SCHEMA = {
    "exchange": "string",
    "symbol": "string",
    "close_date": "date",
    "side": "string",
    "level": "int",
    "msg_no": "bigint",
    "price": "double",
    "amount": "double",
}

_CLOSE_KEYS = [*INSTRUMENT, "close_date"]


@dataclass(frozen=True)
class ClosingBooks:
    """Order book snapshots per instrument and UTC receipt date, as of that date's highest ``msg_no``."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> Table:
        """The backing table. Each snapshot has a sentinel row with a null side, which represents an empty book."""
        partitioning = partition_by_column("close_date", "date")
        return Table(
            self.spark, self.path, SCHEMA, partitioning, [*INSTRUMENT, "side", "level"]
        )

    def levels(self) -> DataFrame:
        """Return all levels of all closing books. Level 1 is the best price on its side."""
        return self.table.read().filter("side is not null")

    def update(self, messages: DataFrame) -> None:
        """Incrementally update the stored books from raw book messages, skipping those already applied."""
        self.table.recover()
        new_messages = lowercase_exchange(messages)
        opening_books = self.table.read()
        if self.table.exists():
            closes = opening_books.filter("side is null").groupBy(*INSTRUMENT)
            high_water_marks = broadcast_if_small(
                closes.agg(F.max("msg_no").alias("seen_no"))
            )
            new_messages = new_messages.join(
                high_water_marks, INSTRUMENT, "left"
            ).filter("(msg_no <= seen_no) is not true")
            opening_books = opening_books.join(high_water_marks, INSTRUMENT).filter(
                "msg_no = seen_no"
            )
        self.table.upsert(closing_books(new_messages, opening_books), _CLOSE_KEYS)


def closing_books(messages: DataFrame, opening_books: DataFrame) -> DataFrame:
    """Compute closing books by applying ``messages`` to ``opening_books``.

    Each message is assigned to the first close at or after it. This is the close of its own receipt date,
    unless the collector's clock jumped back across midnight and messages from two dates interleave.
    """
    dated_messages = messages.withColumn(
        "close_date", utc_date(from_epoch("receipt_timestamp"))
    )
    daily_closes = broadcast_if_small(_number_daily_closes(dated_messages))
    assigned_messages = dated_messages.join(
        daily_closes.drop("close_no"), _CLOSE_KEYS
    ).withColumn(
        "close_no",
        F.expr(
            "closes_before + 1 + array_size(filter(closes_within, c -> c < msg_no))"
        ),
    )
    books = build_segment_end_books(
        union_all(
            [
                assigned_messages,
                to_opening_messages(opening_books, F.lit(0).alias("close_no")),
            ]
        ),
        "close_no",
    )
    closes = daily_closes.select(
        *_CLOSE_KEYS, "close_no", F.col("last_no").alias("msg_no")
    )
    level = F.row_number().over(
        Window.partitionBy(*_CLOSE_KEYS, "side").orderBy(best_price_sort_key())
    )
    return (
        books.join(closes, [*INSTRUMENT, "close_no"])
        .withColumn("level", level)
        .select(*SCHEMA)
    )


def _number_daily_closes(dated_messages: DataFrame) -> DataFrame:
    """Number each instrument's daily closes and find the closes before and within each date's ``msg_no`` range."""
    daily_ranges = dated_messages.groupBy(*_CLOSE_KEYS).agg(
        F.min("msg_no").alias("first_no"), F.max("msg_no").alias("last_no")
    )
    cumulative_closes = F.collect_list("last_no").over(
        Window.partitionBy(*INSTRUMENT).orderBy("last_no")
    )
    return daily_ranges.withColumn("closes", cumulative_closes).selectExpr(
        *_CLOSE_KEYS,
        "last_no",
        "array_size(closes) as close_no",
        "array_size(filter(closes, c -> c < first_no)) as closes_before",
        "filter(closes, c -> c >= first_no and c < last_no) as closes_within",
    )
