"""Plans for training and scoring models on the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeloom.models import anomalies, direction, impact, regimes, trade_side
from tapeloom.plans import TRAIN_CUTOFF
from tapeloom.runtime import new_scratch_dir, materialize
from tapeloom.sources.dataset import Dataset


def mid_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for the next mid-price move, then score a later holdout period."""
    observations_df = direction.build_observations(
        Dataset(spark, data_dir).history("factors")
    )
    labeled_df = materialize(observations_df.filter("went_up is not null"))
    model = direction.train(labeled_df, TRAIN_CUTOFF)
    model.save(spark, new_scratch_dir(spark, "direction-model"))
    return direction.score(labeled_df, model, TRAIN_CUTOFF)


def trade_side_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a buy/sell classifier and predict the side of unlabeled trades and those after the cutoff."""
    read_history = partial(Dataset(spark, data_dir).history, numbered=True)
    return trade_side.predict_sides(
        read_history("trades"), read_history("factors"), TRAIN_CUTOFF
    )


def price_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mid-price change on net buy volume for each instrument."""
    dataset = Dataset(spark, data_dir)
    return impact.fit_impact_regressions(
        impact.build_impact_samples(
            dataset.history("trades"), dataset.history("factors")
        )
    )


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instrument-minutes into four regimes and save the scaling parameters and centroids."""
    features_df = materialize(
        regimes.compute_minute_features(Dataset(spark, data_dir).history("factors"))
    )
    model = regimes.Regimes.fit(features_df)
    assignments_df = model.assign(features_df)
    model.describe(assignments_df).write.parquet(new_scratch_dir(spark, "regimes"))
    return assignments_df


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each instrument-minute against the instrument's baseline rate, latency, gaps and lag."""
    dataset = Dataset(spark, data_dir)
    metrics_df = materialize(
        anomalies.compute_minute_health(
            dataset.history("l2"), dataset.history("trades")
        )
    )
    return anomalies.score_anomalies(
        metrics_df, anomalies.compute_baselines(metrics_df)
    )
