"""Classify a trade's taker side from its price and the prevailing order book."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.analytics.factors import STATE_COLUMNS
from tapeloom.config import INSTRUMENT, STALE_AFTER
from tapeloom.functions.market import is_valid_trade, taker_direction
from tapeloom.functions.times import timestamp_or_now
from tapeloom.models.logistic import LogisticModel
from tapeloom.operators.asof import asof_join
from tapeloom.operators.slices import duplicate_tiebreaker
from tapeloom.runtime import materialize

_ABOVE_MID = "signum(price - book.mid_price)"
_QUOTE_FRESHNESS = (
    f"exp((unix_micros(book.event_ts) - unix_micros(event_ts)) / {STALE_AFTER})"
)

# Features default to 0 when book data is missing. None uses any trade's side, so the label cannot leak.
FEATURES = {
    "above_mid": _ABOVE_MID,
    "above_fresh_mid": f"{_ABOVE_MID} * {_QUOTE_FRESHNESS}",
    "place_in_spread": "tanh(try_divide(price - book.mid_price, abs(book.spread)))",
    "imbalance": "tanh(book.imbalance_5)",
}

# The quote rule: a trade below the mid is a sell; otherwise it is a buy.
QUOTE_RULE = LogisticModel({"above_mid": 1.0})

_TRADE_COLUMNS = [*INSTRUMENT, "event_ts", "price", "amount"]


def predict_sides(
    trades: DataFrame, factors: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on labelled trades before ``train_until`` and predict the side of all other valid trades."""
    is_training = F.col("known_side").isNotNull() & (
        F.col("event_ts") < timestamp_or_now(train_until)
    )
    features = materialize(_with_features(trades, factors))
    model = _train(
        features.filter(is_training).withColumn("is_buy", F.expr("known_side = 'buy'"))
    )
    side = F.when(model.probability() >= 0.5, "buy").otherwise("sell")
    return features.filter(~is_training).select(
        *_TRADE_COLUMNS, "known_side", side.alias("predicted_side")
    )


def _with_features(trades: DataFrame, factors: DataFrame) -> DataFrame:
    known_side = F.when(taker_direction().isNotNull(), F.lower("side")).alias(
        "known_side"
    )
    valid_trades = trades.filter(is_valid_trade()).select(
        *_TRADE_COLUMNS, known_side, duplicate_tiebreaker(trades)
    )
    books = factors.filter("mid_price is not null").select(
        *INSTRUMENT, "event_ts", *STATE_COLUMNS, duplicate_tiebreaker(factors)
    )
    return asof_join(valid_trades, INSTRUMENT, "event_ts", book=books).selectExpr(
        *_TRADE_COLUMNS,
        "known_side",
        *[f"coalesce({expr}, 0) as {name}" for name, expr in FEATURES.items()],
    )


def _train(examples: DataFrame) -> LogisticModel:
    """Fit a model, falling back to the quote rule unless the model is significantly more accurate.

    Uses McNemar's test: under the null hypothesis, each is correct on half of the rows where they disagree.
    """
    fitted = LogisticModel.fit(examples, list(FEATURES), "is_buy")
    predicts_buy = fitted.probability() >= 0.5
    discordant = examples.filter(predicts_buy != (QUOTE_RULE.probability() >= 0.5))
    n_discordant, n_correct = discordant.agg(
        F.count("*"), F.count_if(predicts_buy == F.col("is_buy"))
    ).first()
    return (
        fitted if 2 * n_correct - n_discordant > 2 * n_discordant**0.5 else QUOTE_RULE
    )
