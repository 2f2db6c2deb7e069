"""Baseline latency per instrument, robust to the latency spikes and zero timestamps that skew a plain mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.analytics.latency import with_latency
from tapeloom.config import INSTRUMENT
from tapeloom.runtime import fits_broadcast, materialize, union_all

_BASELINE_COLUMNS = [
    *INSTRUMENT,
    "row_count",
    "kept_rows",
    "rounds",
    "origin + shift as mean_ms",
    "stddev_ms",
]
_LATENCY_MODE_EXPR = "max(struct(count, latency)).latency"


def compute_sigma_clipped_baseline(
    levels: DataFrame, num_stddevs: float = 3.0, margin_ms: float = 1.0
) -> DataFrame:
    """Compute the mean and standard deviation of each instrument's latency after iterative sigma clipping.

    Each iteration drops values more than ``num_stddevs`` standard deviations plus ``margin_ms`` from the mean.
    The remaining values always form a range, so an iteration is a single aggregation over a histogram, and
    the table is scanned once. An instrument is excluded from further iterations once it has no outliers.

    Latencies are centered on the mode of the remaining values to avoid losing precision to a large offset.
    If that origin has itself been clipped, the iteration only recenters.
    """
    histogram = materialize(
        with_latency(levels).groupBy(*INSTRUMENT, "latency").count()
    )
    init_aggs = [
        "sum(count) as row_count",
        "min(latency) as low",
        "max(latency) as high",
        f"{_LATENCY_MODE_EXPR} as origin",
    ]
    ranges = materialize(
        histogram.groupBy(*INSTRUMENT)
        .agg(*map(F.expr, init_aggs))
        .withColumn("rounds", F.lit(0))
    )
    can_broadcast = fits_broadcast(ranges)
    threshold = f"({num_stddevs}d * stddev_ms + {margin_ms}d)"
    has_converged = f"commonest = origin and greatest(high - origin - shift, shift - (low - origin)) <= {threshold}"
    baselines = []
    while True:
        stats = materialize(
            _compute_range_stats(
                histogram, F.broadcast(ranges) if can_broadcast else ranges
            )
        )
        baselines.append(stats.filter(has_converged).selectExpr(*_BASELINE_COLUMNS))
        ranges = stats.filter(f"not ({has_converged})").selectExpr(
            *INSTRUMENT,
            "row_count",
            f"if(commonest = origin, greatest(low, origin + ceil(shift - {threshold})), low) as low",
            f"if(commonest = origin, least(high, origin + floor(shift + {threshold})), high) as high",
            "rounds + int(commonest = origin) as rounds",
            "commonest as origin",
        )
        if ranges.isEmpty():
            return union_all(baselines)


def _compute_range_stats(histogram: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each range's latency min, max, count, mean (as a ``shift`` from the origin), stddev and mode."""
    mean, mean_square = (
        f"sum(pow(latency - origin, {power}) * count) / sum(count)" for power in (1, 2)
    )
    agg_exprs = [
        "min(latency) as low",
        "max(latency) as high",
        "sum(count) as kept_rows",
        f"{mean} as shift",
        f"sqrt(greatest({mean_square} - pow({mean}, 2), 0)) as stddev_ms",
        f"{_LATENCY_MODE_EXPR} as commonest",
    ]
    inliers = histogram.join(ranges, INSTRUMENT).filter("latency between low and high")
    return inliers.groupBy(*INSTRUMENT, "row_count", "rounds", "origin").agg(
        *map(F.expr, agg_exprs)
    )
