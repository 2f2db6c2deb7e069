"""Analytics on reconstructed order books. Expects raw messages with a lower-cased exchange."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import BOOK_DEPTH, INSTRUMENT, MINUTE
from tapeloom.functions.levels import count_complete_entries, is_two_sided
from tapeloom.functions.market import has_valid_quote
from tapeloom.functions.times import floor_to_interval, from_epoch
from tapeloom.operators.asof import asof_join
from tapeloom.operators.book_replay import slice_messages, replay
from tapeloom.operators.book_state import explode_entries
from tapeloom.operators.slices import COPY_NO_COL, agg_through_current
from tapeloom.runtime import materialize


def compute_depth_filter_savings(
    messages: DataFrame, depth: int = BOOK_DEPTH
) -> DataFrame:
    """Measure how much of each instrument's delta traffic the depth filter drops."""
    with_counts = messages.withColumn(
        "entries", count_complete_entries("bids") + count_complete_entries("asks")
    )
    return (
        replay(with_counts, shown=depth, keep=["entries"], only="not is_snapshot")
        .withColumn("passed", F.concat("bids_shown", "asks_shown"))
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("deltas"),
            F.sum("entries").alias("entries"),
            F.expr("sum(array_size(filter(passed, e -> e.amount <= 0))) as removals"),
            F.expr("sum(entries - array_size(passed)) as dropped"),
            F.expr("count_if(array_size(passed) = 0) as silent_deltas"),
        )
        .withColumn("dropped_share", F.try_divide("dropped", "entries"))
    )


def compute_depth_filter_fidelity(
    messages: DataFrame,
    depths: Sequence[int] = (1, 5, BOOK_DEPTH),
    stored_depth: int = BOOK_DEPTH,
) -> DataFrame:
    """Count, per instrument and depth, how often a book rebuilt from the stored level rows is incorrect.

    The depth-filtered entries of each message are replayed a second time and compared with the
    reference book, which is carried as one 64-bit hash per depth.
    """
    slices = slice_messages(messages)
    ref_hashes = {f"truth_{depth}": F.col(f"hash_{depth}") for depth in depths}
    ref_books = replay(
        messages,
        hashed=depths,
        shown=stored_depth,
        keep=["is_snapshot", "timestamp"],
        slices=slices,
    )
    is_stored = F.expr("is_snapshot or timestamp is not null")
    stored_sides = [
        F.when(is_stored, F.col(f"{side}_shown")).alias(side)
        for side in ("bids", "asks")
    ]
    published = materialize(
        ref_books.withColumns(ref_hashes).select(
            "msg_no", *INSTRUMENT, "is_snapshot", *stored_sides, *ref_hashes
        )
    )

    consumer_books = replay(
        published, hashed=depths, keep=list(ref_hashes), slices=slices
    )
    mismatch_exprs = [
        f"hash_{depth} != truth_{depth} as wrong_{i}" for i, depth in enumerate(depths)
    ]
    mismatch_flags = materialize(
        consumer_books.selectExpr("msg_no", *INSTRUMENT, *mismatch_exprs)
    )
    last_match = {
        f"right_{i}": agg_through_current(F.max, F.expr(f"if(wrong_{i}, 0, step)"))
        for i in range(len(depths))
    }
    run_lengths = ", ".join(
        f"{depth}, step - right_{i}" for i, depth in enumerate(depths)
    )
    return (
        slices.running_in_steps(
            mismatch_flags, {"step": agg_through_current(F.sum, F.lit(1))}, last_match
        )
        .selectExpr(
            "msg_no",
            *INSTRUMENT,
            f"stack({len(depths)}, {run_lengths}) as (depth, run)",
        )
        .groupBy(*INSTRUMENT, "depth")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(run > 0) as wrong_books"),
            F.expr("min(if(run > 0, msg_no, null)) as first_wrong_msg_no"),
            F.max("run").alias("longest_wrong_run"),
        )
    )


def compute_depth_profile(messages: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Compute the mean amount, cumulative amount and distance from the mid per instrument and level.

    Books with the same number of levels are pre-aggregated, so the cumulative sum over levels
    runs once per group instead of once per book.
    """
    books = (
        replay(messages, top=depth)
        .withColumn("mid", F.expr("(get(bids, 0).price + get(asks, 0).price) / 2"))
        .filter("mid > 0")
    )
    size_columns = [
        F.array_size(side).alias(f"{side}_size") for side in ("bids", "asks")
    ]
    side_depth = F.expr("if(side = 'bid', bids_size, asks_size) as size")
    level_totals = (
        explode_entries(
            books, F.col("bids"), F.col("asks"), *INSTRUMENT, "mid", *size_columns
        )
        .groupBy(*INSTRUMENT, "side", side_depth, F.col("place").alias("level"))
        .agg(
            F.count("*").alias("count"),
            F.sum("amount").alias("amount"),
            F.expr("sum(10000 * abs(price - mid) / mid) as distance"),
        )
    )
    level_window = Window.partitionBy(*INSTRUMENT, "side", "size").orderBy("level")
    return (
        level_totals.withColumn("cumulative", F.sum("amount").over(level_window))
        .groupBy(*INSTRUMENT, "side", "level")
        .agg(
            F.sum("count").alias("books"),
            F.expr("sum(amount) / sum(count) as mean_amount"),
            F.expr("sum(cumulative) / sum(count) as mean_cumulative_amount"),
            F.expr("sum(distance) / sum(count) as mean_distance_bps"),
        )
    )


def compute_order_flow(messages: DataFrame) -> DataFrame:
    """Compute buy and sell pressure from top-of-book changes, per instrument and minute.

    These are the two components of the order flow imbalance of Cont, Kukanov and Stoikov (2014).
    """
    changes = (
        replay(
            messages,
            top=1,
            before=True,
            keep=["receipt_timestamp"],
            only="not is_snapshot",
        )
        .filter(is_two_sided() & is_two_sided("bids_before", "asks_before"))
        .selectExpr(
            "*",
            "bids[0] as bid",
            "asks[0] as ask",
            "bids_before[0] as was_bid",
            "asks_before[0] as was_ask",
        )
    )
    buy_pressure = (
        "if(bid.price < was_bid.price, 0, bid.amount)"
        " + if(ask.price < was_ask.price, 0, was_ask.amount)"
    )
    sell_pressure = (
        "if(bid.price > was_bid.price, 0, was_bid.amount)"
        " + if(ask.price > was_ask.price, 0, ask.amount)"
    )
    minute = floor_to_interval(from_epoch("receipt_timestamp"), MINUTE).alias(
        "minute_start"
    )
    return changes.groupBy(*INSTRUMENT, minute).agg(
        F.count("*").alias("deltas"),
        F.expr(f"sum({buy_pressure}) as buy_pressure"),
        F.expr(f"sum({sell_pressure}) as sell_pressure"),
    )


def find_crossed_book_episodes(messages: DataFrame) -> DataFrame:
    """Find runs of consecutive messages that left the best bid at or above the best ask.

    ``ended_by`` is the type of the message that uncrossed the book, or null if it is still crossed.
    """
    slices = slice_messages(messages)
    episode_rows = (
        replay(messages, top=1, before=True, keep=["is_snapshot"], slices=slices)
        .selectExpr(
            *INSTRUMENT,
            "msg_no",
            "is_snapshot",
            "get(bids, 0).price - get(asks, 0).price as overlap",
            "(get(bids, 0).price >= get(asks, 0).price) is true as is_crossed",
            "(get(bids_before, 0).price >= get(asks_before, 0).price) is true as was_crossed",
        )
        .filter("is_crossed or was_crossed")
    )
    if slices.cuts:
        episode_rows = materialize(episode_rows)
    episode_start = agg_through_current(F.max, F.expr("if(was_crossed, null, msg_no)"))
    ended_by_snapshot = "max(if(is_crossed, null, is_snapshot))"
    return (
        slices.running(episode_rows, first_msg_no=episode_start)
        .groupBy(*INSTRUMENT, "first_msg_no")
        .agg(
            F.expr("max(if(is_crossed, msg_no, null)) as last_msg_no"),
            F.expr("count_if(is_crossed) as messages"),
            F.max("overlap").alias("max_overlap"),
            F.expr(
                f"case {ended_by_snapshot} when true then 'snapshot' when false then 'delta' end"
            ).alias("ended_by"),
        )
    )


def compare_tickers_to_books(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compare ticker quotes with the top of book as of their receipt time, per instrument."""
    key_columns = [
        *INSTRUMENT,
        "receipt_timestamp",
        "msg_no",
        f"msg_no as {COPY_NO_COL}",
    ]
    top_of_book = replay(messages, top=1, keep=["receipt_timestamp"]).selectExpr(
        *key_columns, "get(bids, 0).price as bid", "get(asks, 0).price as ask"
    )
    quotes = tickers.filter(has_valid_quote()).selectExpr(*key_columns, "bid", "ask")
    difference = "greatest(abs(bid - book.bid), abs(ask - book.ask))"
    return (
        asof_join(
            quotes, INSTRUMENT, "receipt_timestamp", book=materialize(top_of_book)
        )
        .withColumn("has_book", F.expr("book.bid is not null and book.ask is not null"))
        .groupBy(*INSTRUMENT)
        .agg(
            F.count("*").alias("quotes"),
            F.expr("count_if(has_book) as compared"),
            F.expr("count_if(has_book and bid = book.bid) as bid_equal"),
            F.expr("count_if(has_book and ask = book.ask) as ask_equal"),
            F.expr(f"max(if(has_book, {difference}, null)) as max_difference"),
        )
    )
