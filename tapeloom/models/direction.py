"""Predict the direction of the next mid-price move from order-book factors."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.analytics.factors import deduplicate_by_timestamp
from tapeloom.config import INSTRUMENT
from tapeloom.functions.times import timestamp_or_now
from tapeloom.models.logistic import LogisticModel
from tapeloom.operators.neighbours import with_neighbours

# All features are bounded and independent of price scale, so one model works for every instrument.
FEATURES = {
    "imbalance": "greatest(-1, least(1, imbalance_5))",
    "previous_imbalance": "greatest(-1, least(1, coalesce(previous.imbalance_5, 0)))",
    "last_move": "coalesce(signum(mid_price - previous.mid_price), 0)",
}

# Relative mid-price changes within this tolerance are treated as no move.
MIN_PRICE_MOVE = 1e-9


def build_observations(factors: DataFrame) -> DataFrame:
    """Build features (without look-ahead) and a next-move label for each instrument and timestamp.

    ``went_up`` is null unless the next row, at ``outcome_ts``, follows without a feed gap and changes the mid.
    """
    valid_factors = factors.filter("mid_price > 0 and imbalance_5 is not null")
    states = deduplicate_by_timestamp(valid_factors, ["mid_price", "imbalance_5"])
    has_moved = f"abs(following.mid_price - mid_price) > {MIN_PRICE_MOVE} * mid_price"
    return with_neighbours(
        states, INSTRUMENT, ["event_ts"], previous=True, following=True
    ).selectExpr(
        *INSTRUMENT,
        "event_ts",
        "following.event_ts as outcome_ts",
        f"if({has_moved}, following.mid_price > mid_price, null) as went_up",
        *[f"{expr} as {name}" for name, expr in FEATURES.items()],
    )


def train(observations: DataFrame, until: datetime) -> LogisticModel:
    """Train on labelled observations whose outcome was known before ``until``."""
    training_set = observations.filter(
        F.col("went_up").isNotNull() & (F.col("outcome_ts") < timestamp_or_now(until))
    )
    return LogisticModel.fit(training_set, list(FEATURES), "went_up")


def score(observations: DataFrame, model: LogisticModel, since: datetime) -> DataFrame:
    """Predict ``p_up``, the probability that the next move is upward, for rows at or after ``since``."""
    scoring_set = observations.filter(F.col("event_ts") >= timestamp_or_now(since))
    return scoring_set.select(
        *INSTRUMENT, "event_ts", "went_up", model.probability().alias("p_up")
    )
