"""Market regimes: instrument-minutes clustered by spread, imbalance and price range."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.analytics.factors import filter_complete_states
from tapeloom.config import INSTRUMENT, MINUTE
from tapeloom.functions.times import floor_to_interval

FEATURE_COLUMNS = ["spread_bps", "abs_imbalance", "range_bps"]


def compute_minute_features(factors: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` for each instrument and minute."""
    return (
        filter_complete_states(factors)
        .filter("mid_price > 0")
        .groupBy(
            *INSTRUMENT, floor_to_interval("event_ts", MINUTE).alias("minute_start")
        )
        .agg(
            F.expr("avg(10000 * spread / mid_price) as spread_bps"),
            F.expr("avg(abs(imbalance_5)) as abs_imbalance"),
            F.expr("10000 * (max(mid_price) / min(mid_price) - 1) as range_bps"),
        )
    )


@dataclass(frozen=True)
class Regimes:
    """A k-means regime model: feature scaling parameters and centroids in standardised units.

    Means and standard deviations are computed after max-abs scaling, to avoid overflow when squaring.
    """

    magnitudes: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0,) * len(FEATURE_COLUMNS),)

    @classmethod
    def fit(cls, minutes: DataFrame, k: int = 4) -> "Regimes":
        """Fit ``k`` regimes, at most one per distinct point, numbered by ascending spread."""
        max_abs = minutes.agg(
            *[
                F.max(F.when(F.abs(name) < math.inf, F.abs(name)))
                for name in FEATURE_COLUMNS
            ]
        ).first()
        magnitudes = [magnitude or 1.0 for magnitude in max_abs]
        scaled = list(map(_scale_feature, FEATURE_COLUMNS, magnitudes))
        model = cls(
            magnitudes,
            *minutes.agg(
                F.array(*map(F.avg, scaled)), F.array(*map(F.stddev_pop, scaled))
            ).first()
        )
        if not any(model.deviations):
            return model
        points = minutes.select(
            array_to_vector(F.array(*model._standardised())).alias("features")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        fitted = KMeans(
            k=k, initSteps=k, maxIter=200, tol=1e-3, solver="row", seed=0
        ).fit(points)
        centroids = [
            centre.tolist()
            for centre, size in zip(
                fitted.clusterCenters(), fitted.summary.clusterSizes
            )
            if size
        ]
        return replace(model, centres=sorted(centroids)).completed(minutes, k)

    def completed(self, minutes: DataFrame, k: int) -> "Regimes":
        """Return the model extended to ``k`` regimes, at most one per distinct point.

        K-means can leave clusters empty. Each is reseeded at the point farthest from its nearest centroid.
        """
        model = self
        while len(model.centres) < k:
            distance_and_point = F.struct(
                F.array_min(model._distances()), F.array(*model._standardised())
            )
            distance, farthest = minutes.agg(F.max(distance_and_point)).first()[0]
            candidate = (
                replace(model, centres=[*model.centres, farthest])._settled(minutes)
                if distance
                else model
            )
            if len(candidate.centres) <= len(model.centres):
                break
            model = candidate
        return model

    def assign(self, minutes: DataFrame) -> DataFrame:
        """Add a ``regime`` column with the index of the nearest centroid."""
        nearest = (
            F.array_position(self._distances(), F.array_min(self._distances())) - 1
        )
        return minutes.withColumn("regime", nearest.cast("int"))

    def describe(self, assignments: DataFrame) -> DataFrame:
        """Return the minute count, standardised mean and scaling parameters for each regime and feature."""
        feature_stats = [
            F.struct(
                F.lit(name).alias("measure"),
                F.avg(standardised).alias("regime_mean"),
                (F.lit(mean) * magnitude).alias("scaling_mean"),
                (F.lit(stddev) * magnitude).alias("scaling_deviation"),
            )
            for name, standardised, magnitude, mean, stddev in zip(
                FEATURE_COLUMNS,
                self._standardised(),
                self.magnitudes,
                self.means,
                self.deviations,
            )
        ]
        regimes = assignments.groupBy("regime").agg(
            F.count("*").alias("minutes"), F.array(*feature_stats).alias("measures")
        )
        return regimes.select("regime", "minutes", F.inline("measures"))

    def _standardised(self) -> list[Column]:
        return [
            (_scale_feature(name, magnitude) - mean) / stddev if stddev else F.lit(0.0)
            for name, magnitude, mean, stddev in zip(
                FEATURE_COLUMNS, self.magnitudes, self.means, self.deviations
            )
        ]

    def _distances(self) -> Column:
        point = self._standardised()
        return F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )

    def _settled(self, minutes: DataFrame) -> "Regimes":
        """Run Lloyd's algorithm until the centroids converge."""
        model = self
        while True:
            means = (
                model.assign(minutes)
                .groupBy("regime")
                .agg(F.array(*map(F.avg, model._standardised())))
                .collect()
            )
            max_shift = max(
                math.dist(mean, model.centres[regime]) for regime, mean in means
            )
            model = replace(model, centres=sorted(mean for _, mean in means))
            if max_shift < 1e-3:
                return model


def _scale_feature(measure: str, magnitude: float) -> Column:
    """Max-abs scale a feature to [-1, 1], mapping infinities to +/-2 and NaN to 0."""
    value = F.nanvl(measure, F.lit(0.0))
    return F.when(F.abs(value) < math.inf, value / magnitude).otherwise(
        2 * F.signum(value)
    )
