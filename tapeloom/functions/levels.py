"""Column expressions for the ``bids`` and ``asks`` arrays of book messages and reconstructed order books.

An entry is complete if its price and amount are both non-null. A null array is treated as empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.config import IMBALANCE_LEVELS

_COMPLETE_ENTRY_PREDICATE = "e -> e.price is not null and e.amount is not null"


def count_complete_entries(entries: str) -> Column:
    """Count the complete entries in an array."""
    return F.expr(
        f"coalesce(array_size(filter({entries}, {_COMPLETE_ENTRY_PREDICATE})), 0)"
    )


def deduplicate_entries(entries: str) -> Column:
    """Deduplicate entries by price, keeping the last complete one. Output order is unspecified.

    Most arrays are already complete and unique, so they skip the sort. ``array_contains`` catches two edge
    cases: null elements, for which it returns null, and zero prices, which may appear as both 0.0 and -0.0.
    """
    prices = f"{entries}.price"
    is_complete_and_unique = (
        f"not array_contains({prices}, 0d) and array_contains({entries}.amount, double('nan')) = false"
        f" and (array_size({entries}) < 2"
        f" or array_size(array_distinct({prices})) = array_size({entries}))"
    )
    indexed = f"transform({entries}, (e, i) -> struct(e.price as price, i, e.amount as amount))"
    last_per_price = (
        "transform(filter(sorted, (e, i) -> not e.price <=> get(sorted, i + 1).price),"
        " e -> struct(e.price as price, e.amount as amount))"
    )
    sorted_by_price = f"sort_array(filter({indexed}, {_COMPLETE_ENTRY_PREDICATE}))"
    return F.expr(
        f"if({is_complete_and_unique}, {entries}, transform(array({sorted_by_price}), sorted -> {last_per_price})[0])"
    )


def best_levels(entries: str, side: str, depth: int) -> Column:
    """Return the top ``depth`` levels with a positive amount for one side of a snapshot, best price first."""
    active_levels = F.filter(
        deduplicate_entries(entries), lambda entry: entry["amount"] > 0
    )
    return F.slice(F.sort_array(active_levels, asc=side == "ask"), 1, depth)


def best_price_sort_key() -> Column:
    """Return a sort key that orders level rows with the highest bid or lowest ask first."""
    return F.expr("if(side = 'bid', -price, price)")


def is_two_sided(bids: str = "bids", asks: str = "asks") -> Column:
    """Check whether both sides of a book have at least one level."""
    return F.expr(f"array_size({bids}) > 0 and array_size({asks}) > 0")


def top_volume(levels: str, depth: int = IMBALANCE_LEVELS) -> Column:
    """Sum the amounts of the top ``depth`` levels. The array must be sorted best price first."""
    return F.expr(
        " + ".join(f"coalesce(get({levels}, {i}).amount, 0d)" for i in range(depth))
    )


def imbalance(bid_volume: str, ask_volume: str) -> Column:
    """Return the bid/ask volume imbalance in [-1, 1], or 0 if there is no volume."""
    total = f"({bid_volume} + {ask_volume})"
    return F.expr(f"if({total} > 0, ({bid_volume} - {ask_volume}) / {total}, 0d)")
