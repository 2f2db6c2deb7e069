"""Per-minute feed anomaly detection against each instrument's own baseline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.analytics.latency import with_latency
from tapeloom.analytics.quality import PERCENTILE_ACCURACY
from tapeloom.config import INSTRUMENT, MINUTE
from tapeloom.functions.market import sequence_step
from tapeloom.functions.times import (
    floor_to_interval,
    micros_between,
    millis_between,
    add_micros,
)
from tapeloom.operators.neighbours import with_neighbours
from tapeloom.operators.slices import Slices, agg_following, before, agg_from_current
from tapeloom.runtime import broadcast_if_small, materialize


@dataclass(frozen=True)
class Signal:
    """A scaled metric as a SQL expression, with a lower bound on the standard deviation used to score it."""

    scaled: str
    least_spread: float | str
    low_is_abnormal: bool = False


# Rates and delays vary multiplicatively, so they are compared on a log scale. The message rate also allows
# for sampling noise in small counts, so an empty minute on a low-volume instrument does not trigger an alert.
SIGNALS = {
    "message_rate": Signal(
        "ln(1 + messages)",
        "greatest(0.25, exp(-usual_message_rate[1] / 2))",
        low_is_abnormal=True,
    ),
    "latency": Signal("asinh(latency_ms / 50)", 0.1, low_is_abnormal=True),
    "gap_rate": Signal("gap_rate", 0.1),
    "trade_lag": Signal("asinh(abs(trade_lag_ms) / 5000)", 0.5),
}

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

ALERT_SCORE = 3.5


def compute_minute_health(
    levels: DataFrame, trades: DataFrame, max_outage: int = 15 * MINUTE
) -> DataFrame:
    """Compute health metrics per instrument and receipt minute, from its first row to the end of the dataset.

    The metrics are the number of book ``messages``, their median ``latency_ms``, the fraction with a
    sequence gap, and the lag of trades behind the book at the end of the minute.

    A minute with no data for the instrument has 0 messages, and ``silence`` gives the scope of the outage:
    ``instrument``, ``exchange`` or ``collector``. If no data at all arrives for over ``max_outage``, the
    collector is assumed to be stopped. Such a ``pause`` is collapsed into one row with its duration in
    ``minutes``, so an outlier timestamp decades in the past adds only a single row.
    """
    active = materialize(_aggregate_active_minutes(levels, trades))
    timeline = broadcast_if_small(_build_timeline(active, max_outage))
    first_seen = (
        active.groupBy(*INSTRUMENT)
        .agg(F.min("minute_start").alias("minute_start"))
        .join(timeline, "minute_start")
    )
    grid = first_seen.selectExpr(
        *INSTRUMENT, "explode(sequence(slot, last_slot)) as slot"
    ).join(timeline, "slot")
    exchange_activity = active.groupBy("exchange", "minute_start").agg(
        F.count("*").alias("senders")
    )
    outage_scope_sql = """
        case
            when messages is not null then null
            when senders is not null then 'instrument'
            when is_running then 'exchange'
            when minutes = 1 then 'collector'
            else 'pause'
        end as silence
    """
    metrics = [
        "coalesce(messages, 0) as messages",
        "latency_ms",
        "gap_rate",
        "trade_lag_ms",
    ]
    return (
        grid.join(
            broadcast_if_small(exchange_activity), ["exchange", "minute_start"], "left"
        )
        .join(active, [*INSTRUMENT, "minute_start"], "left")
        .selectExpr(*INSTRUMENT, "minute_start", "minutes", outage_scope_sql, *metrics)
    )


def _build_timeline(active: DataFrame, max_outage: int) -> DataFrame:
    """Build a gap-filled timeline of minutes and pauses, indexed by ``slot``, flagging those with data."""
    # A single key with one row per minute, regardless of volume. A long history is sliced like any skewed key.
    minutes = materialize(
        active.select(F.lit("all").alias("feed"), "minute_start").distinct()
    )
    gap_micros = micros_between("minute_start", "resumed") - MINUTE
    gap_minutes = (gap_micros / MINUTE).cast("bigint")
    slot_count = 1 + F.when(gap_micros > max_outage, 1).otherwise(
        F.coalesce(gap_minutes, F.lit(0))
    )
    indexed = Slices.balanced(minutes, ["feed"], ["minute_start"]).running_in_steps(
        minutes,
        {"resumed": agg_following(F.min, "minute_start")},
        {
            "earlier": before(F.sum, slot_count),
            "remaining": agg_from_current(F.sum, slot_count),
        },
    )
    step = F.col("step")
    slot_offset = F.coalesce("earlier", F.lit(0))
    return indexed.withColumn(
        "step", F.explode(F.sequence(F.lit(0), slot_count - 1))
    ).select(
        (slot_offset + step).alias("slot"),
        (slot_offset + F.col("remaining") - 1).alias("last_slot"),
        (step == 0).alias("is_running"),
        F.when((step > 0) & (gap_micros > max_outage), gap_minutes)
        .otherwise(1)
        .alias("minutes"),
        add_micros("minute_start", step * MINUTE).alias("minute_start"),
    )


def _aggregate_active_minutes(levels: DataFrame, trades: DataFrame) -> DataFrame:
    order_cols = ["event_ts", "seq_id", "receipt_ts"]
    has_timestamps = "event_ts is not null and receipt_ts is not null"
    messages = levels.filter(has_timestamps).select(*INSTRUMENT, *order_cols).distinct()
    minute = floor_to_interval("receipt_ts", MINUTE).alias("minute_start")
    book_minutes = (
        with_latency(with_neighbours(messages, INSTRUMENT, order_cols, previous=True))
        .groupBy(*INSTRUMENT, minute)
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("latency", 0.5, PERCENTILE_ACCURACY).alias(
                "latency_ms"
            ),
            (
                F.count_if(sequence_step("previous.seq_id", "seq_id") > 1)
                / F.count("*")
            ).alias("gap_rate"),
            F.max("event_ts").alias("book_ts"),
        )
    )
    trade_minutes = (
        trades.filter(has_timestamps)
        .groupBy(*INSTRUMENT, minute)
        .agg(F.max("event_ts").alias("trade_ts"))
    )
    running_window = Window.partitionBy(*INSTRUMENT).orderBy("minute_start")
    lag = millis_between(
        F.max("trade_ts").over(running_window), F.max("book_ts").over(running_window)
    )
    return (
        book_minutes.join(trade_minutes, [*INSTRUMENT, "minute_start"], "full")
        .fillna({"messages": 0})
        .withColumn("trade_lag_ms", lag)
        .drop("book_ts", "trade_ts")
    )


def compute_baselines(minutes: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per instrument as an outlier-robust baseline, excluding empty minutes."""
    return (
        minutes.filter("silence is null")
        .groupBy(*INSTRUMENT)
        .agg(
            *[
                F.percentile_approx(
                    F.expr(signal.scaled), [0.25, 0.5, 0.75], PERCENTILE_ACCURACY
                ).alias(f"usual_{name}")
                for name, signal in SIGNALS.items()
            ]
        )
    )


def score_anomalies(
    minutes: DataFrame, baselines: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Compute robust z-scores for each minute against the output of ``compute_baselines``.

    ``anomaly_score`` is the highest signal score. For anomalies, ``cause`` is the outage scope if there is
    one (e.g. ``exchange_outage``), otherwise the highest-scoring signal. A pause scores 0.
    """
    scored = minutes.join(baselines, INSTRUMENT, "left").selectExpr(
        *minutes.columns,
        *[
            f"{_build_score_sql(name, signal)} as {name}_score"
            for name, signal in SIGNALS.items()
        ],
    )
    when_clauses = " ".join(f"when {name}_score then '{name}'" for name in SIGNALS)
    cause = f"coalesce(silence || '_outage', case anomaly_score {when_clauses} end)"
    return (
        scored.withColumn(
            "anomaly_score", F.greatest(*[f"{name}_score" for name in SIGNALS])
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= alert_score)
        .withColumn("cause", F.expr(f"if(is_anomaly, {cause}, null)"))
    )


def _build_score_sql(name: str, signal: Signal) -> str:
    quartiles = f"usual_{name}"
    robust_stddev = f"greatest(({quartiles}[2] - {quartiles}[0]) / {NORMAL_IQR}, {signal.least_spread})"
    z_score = f"if(silence = 'pause', 0, ({signal.scaled} - {quartiles}[1]) / {robust_stddev})"
    return (
        f"greatest(abs({z_score}), 0)"
        if signal.low_is_abnormal
        else f"greatest({z_score}, 0)"
    )
