"""Asset valuation in a common currency by traversing the graph of trading pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.market import is_valid_trade
from tapeloom.functions.times import utc_date
from tapeloom.runtime import materialize, union_all

VALUATION_CURRENCY = "USDT"

_ASSET_KEYS = ["event_date", "asset"]


def compute_implied_prices(trades: DataFrame) -> DataFrame:
    """Compute the daily USDT price of every asset in a traded ``BASE-QUOTE`` pair.

    Each asset is priced along the path with the fewest ``hops``, with ties broken by the smallest
    symbol. Unreachable assets get a null price. A breadth-first search runs over all days at once
    and stops when it finds no new assets.
    """
    edges = materialize(_build_price_edges(trades))
    assets = edges.select(*_ASSET_KEYS).distinct()
    roots = assets.filter(F.col("asset") == VALUATION_CURRENCY).selectExpr(
        *_ASSET_KEYS, "0 as hops", "string(null) as via_symbol", "1d as usdt_price"
    )
    layers = [roots]
    while not (layer := materialize(_expand_frontier(edges, layers))).isEmpty():
        layers.append(layer)
    return assets.join(union_all(layers), _ASSET_KEYS, "left")


def _build_price_edges(trades: DataFrame) -> DataFrame:
    """Build an edge in each direction per pair and day, with the pair's VWAP as the rate."""
    return (
        trades.filter(is_valid_trade())
        .groupBy(utc_date("event_ts").alias("event_date"), "symbol")
        .agg(F.expr("sum(price * amount) / sum(amount) as rate"))
        .withColumn("names", F.split("symbol", "-"))
        .filter("array_size(names) = 2 and not array_contains(names, '')")
        .selectExpr(
            "event_date",
            "symbol",
            "rate",
            "stack(2, names[0], names[1], true, names[1], names[0], false)"
            " as (asset, neighbour, is_base)",
        )
        .filter("asset != neighbour")
    )


def _expand_frontier(edges: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """Return the next BFS layer. Edges are bidirectional, so all visited neighbours are in the last two layers."""
    frontier = layers[-1].selectExpr(
        "event_date", "asset as neighbour", "usdt_price as known"
    )
    price_expr = "if(is_base, known * rate, try_divide(known, rate))"
    return (
        edges.join(frontier, ["event_date", "neighbour"])
        .groupBy(*_ASSET_KEYS)
        .agg(
            F.expr(
                f"min(struct(symbol as via_symbol, {price_expr} as usdt_price)) as step"
            )
        )
        .join(union_all(layers[-2:]).select(*_ASSET_KEYS), _ASSET_KEYS, "left_anti")
        .select(*_ASSET_KEYS, F.lit(len(layers)).alias("hops"), "step.*")
    )
