"""Time series derived from the stored, irregularly spaced factor rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.config import HOUR, INSTRUMENT, MINUTE, SECOND, STALE_AFTER
from tapeloom.functions.times import (
    floor_to_interval,
    interval_index,
    micros_between,
    add_micros,
)
from tapeloom.operators.neighbours import with_neighbours
from tapeloom.operators.slices import duplicate_tiebreaker
from tapeloom.runtime import union_all

# Columns that describe the book state. Timestamp ties keep the greatest row, compared in this order.
STATE_COLUMNS = ["mid_price", "spread", "imbalance_5"]

# The EWMA is computed in blocks of BLOCK_HALF_LIVES half-lives. After BLOCKS_UNTIL_UNDERFLOW full
# blocks, a weight is below 2 ** -1074 and underflows to zero as a double, so older rows contribute nothing.
BLOCK_HALF_LIVES = 30
BLOCKS_UNTIL_UNDERFLOW = 36


def filter_complete_states(factors: DataFrame) -> DataFrame:
    """Keep factor rows where ``event_ts`` and all ``STATE_COLUMNS`` are non-null."""
    states = factors.select(
        *INSTRUMENT, "event_ts", *STATE_COLUMNS, duplicate_tiebreaker(factors)
    )
    return states.filter(
        " and ".join(f"{name} is not null" for name in ("event_ts", *STATE_COLUMNS))
    )


def deduplicate_by_timestamp(factors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the greatest row per instrument and timestamp, comparing ``columns`` in order."""
    grouped = factors.filter("event_ts is not null").groupBy("event_ts", *INSTRUMENT)
    if len(columns) == 1:
        return grouped.agg(F.max(columns[0]).alias(columns[0]))
    deduplicated = grouped.agg(F.max(F.struct(*columns)).alias("greatest"))
    return deduplicated.select(*INSTRUMENT, "event_ts", "greatest.*")


def resample_factors(
    factors: DataFrame, step: int = SECOND, max_age: int = STALE_AFTER
) -> DataFrame:
    """Forward-fill factors to every multiple of ``step``, omitting grid points where they are stale."""
    first_tick = interval_index(add_micros("event_ts", step - 1), step)
    last_tick = interval_index(add_micros("state.event_ts", max_age - 1), step)
    latest_states = (
        filter_complete_states(factors)
        .groupBy(F.timestamp_micros(first_tick * step).alias("from_ts"), *INSTRUMENT)
        .agg(F.max(F.struct("event_ts", *STATE_COLUMNS)).alias("state"))
    )
    return (
        with_neighbours(
            latest_states, INSTRUMENT, ["from_ts"], following=True, within=max_age
        )
        .withColumn("first", interval_index("from_ts", step))
        .withColumn(
            "last", F.least(last_tick, interval_index("following.from_ts", step) - 1)
        )
        .filter("first <= last")
        .withColumn("tick", F.explode(F.sequence("first", "last")))
        .selectExpr(
            *INSTRUMENT,
            f"timestamp_micros(tick * {step}) as grid_ts",
            "state.event_ts as factor_ts",
            *[f"state.{name}" for name in STATE_COLUMNS],
        )
    )


def compute_time_weighted_spread(
    factors: DataFrame, max_age: int = STALE_AFTER
) -> DataFrame:
    """Compute the time-weighted mean spread per instrument and minute.

    Each value is valid until the next one, for at most ``max_age``. ``covered_us`` is the total time
    with a valid value, and ``crossed_us`` is the part of it with a spread of zero or less.
    """
    spreads = deduplicate_by_timestamp(factors.filter("spread is not null"), ["spread"])
    minutes = F.sequence(
        interval_index("event_ts", MINUTE),
        interval_index(add_micros("until", -1), MINUTE),
    )
    duration_us = micros_between(
        F.greatest("event_ts", "minute_start"),
        F.least("until", add_micros("minute_start", MINUTE)),
    )
    return (
        with_neighbours(
            spreads, INSTRUMENT, ["event_ts"], following=True, within=max_age
        )
        .withColumn(
            "until", F.coalesce("following.event_ts", add_micros("event_ts", max_age))
        )
        .withColumn("minute", F.explode(minutes))
        .withColumn("minute_start", F.expr(f"timestamp_micros(minute * {MINUTE})"))
        .withColumn("held", duration_us)
        .groupBy(*INSTRUMENT, "minute_start")
        .agg(
            F.sum("held").alias("covered_us"),
            F.expr("sum(if(spread <= 0, held, 0)) as crossed_us"),
            F.expr("sum(spread * held) / sum(held) as mean_spread"),
        )
    )


def compute_ewma(factors: DataFrame, half_life: int = 10 * SECOND) -> DataFrame:
    """Compute exponentially weighted moving averages of the mid price and imbalance.

    A row's weight is fixed relative to the start of its time block, so the averages are ratios of
    running sums. Blocks are short enough that no weight overflows. Each block's initial state is
    derived from the totals of the preceding blocks, so all blocks are summed in parallel.
    """
    block_width = BLOCK_HALF_LIVES * half_life
    block_keys = [*INSTRUMENT, "block"]
    sums = {"weights": "1", "mids": "mid_price", "imbalances": "imbalance_5"}
    timestamp_totals = (
        factors.filter(
            "event_ts is not null and mid_price is not null and imbalance_5 is not null"
        )
        .groupBy(*INSTRUMENT, "event_ts")
        .agg(*[F.expr(f"sum({value}) as {name}") for name, value in sums.items()])
        .withColumn("block", interval_index("event_ts", block_width))
        .withColumn(
            "growth",
            F.expr(f"pow(2, pmod(unix_micros(event_ts), {block_width}) / {half_life})"),
        )
    )
    block_totals = timestamp_totals.groupBy(*block_keys).agg(
        *[F.expr(f"sum({name} * growth) as {name}") for name in sums]
    )
    lookback_window = (
        Window.partitionBy(*INSTRUMENT)
        .orderBy("block")
        .rangeBetween(-BLOCKS_UNTIL_UNDERFLOW, -1)
    )
    decay = f"pow(2, (past.block - block) * {BLOCK_HALF_LIVES})"
    block_history = block_totals.withColumn(
        "pasts", F.collect_list(F.struct("block", *sums)).over(lookback_window)
    )
    initial_states = block_history.selectExpr(
        *block_keys,
        "1d as growth",
        *[
            f"aggregate(pasts, 0d, (sum, past) -> sum + past.{name} * {decay}) as {name}"
            for name in sums
        ],
    )
    running_window = (
        Window.partitionBy("block", *INSTRUMENT)
        .orderBy(F.asc_nulls_first("event_ts"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([initial_states, timestamp_totals])
        .withColumns(
            {
                name: F.expr(f"sum({name} * growth)").over(running_window)
                for name in sums
            }
        )
        .filter("event_ts is not null")
        .selectExpr(
            *INSTRUMENT,
            "event_ts",
            "mids / weights as smooth_mid",
            "imbalances / weights as smooth_imbalance",
            "weights / growth as weight",
        )
    )


def compute_hourly_volatility(
    factors: DataFrame, max_gap: int = STALE_AFTER
) -> DataFrame:
    """Compute realized mid-price volatility per instrument and hour, excluding returns that span a gap."""
    mids = deduplicate_by_timestamp(factors.filter("mid_price > 0"), ["mid_price"])
    return (
        with_neighbours(mids, INSTRUMENT, ["event_ts"], previous=True, within=max_gap)
        .filter("previous is not null")
        .withColumn("move", F.expr("ln(mid_price / previous.mid_price)"))
        .groupBy(*INSTRUMENT, floor_to_interval("event_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("returns"),
            F.expr("10000 * sqrt(sum(move * move)) as volatility_bps"),
            F.expr("10000 * max(abs(move)) as max_move_bps"),
        )
    )


def compute_returns_by_imbalance(
    factors: DataFrame, max_gap: int = STALE_AFTER
) -> DataFrame:
    """Summarize one-step forward mid-price returns per exchange, in ten equal-width imbalance buckets."""
    valid_factors = factors.filter("mid_price > 0 and imbalance_5 between -1 and 1")
    states = deduplicate_by_timestamp(valid_factors, ["mid_price", "imbalance_5"])
    imbalance_bucket = F.expr("int(least(floor((imbalance_5 + 1) * 5), 9)) as band")
    return (
        with_neighbours(
            states, INSTRUMENT, ["event_ts"], following=True, within=max_gap
        )
        .filter("following is not null")
        .withColumn("move", F.expr("10000 * (following.mid_price / mid_price - 1)"))
        .groupBy("exchange", imbalance_bucket)
        .agg(
            F.count("*").alias("samples"),
            F.expr("count_if(move > 1e-5) as rises"),
            F.expr("count_if(move < -1e-5) as falls"),
            F.avg("move").alias("mean_return_bps"),
        )
    )
