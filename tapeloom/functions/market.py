"""Trade and quote expressions shared by multiple reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_trade() -> Column:
    """Check whether a trade has an event timestamp and a positive price and amount."""
    return F.expr("event_ts is not null and price > 0 and amount > 0")


def has_valid_quote() -> Column:
    """Check whether a ticker message has a positive bid and ask."""
    return F.expr("bid > 0 and ask > 0")


def taker_direction() -> Column:
    """Return 1 for a buy, -1 for a sell and null for any other side. Matching is case-insensitive."""
    return F.expr("case lower(side) when 'buy' then 1 when 'sell' then -1 end")


def amount_for_side(side: str) -> Column:
    """Return the trade amount if the trade is on ``side``, otherwise 0."""
    return F.expr(f"if(lower(side) = '{side}', amount, 0d)")


def sequence_step(previous_col: str, current_col: str) -> Column:
    """Return the difference between two sequence numbers, as a decimal to avoid bigint overflow."""
    return F.col(current_col).cast("decimal(19)") - F.col(previous_col)
