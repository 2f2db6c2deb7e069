"""Tests for the models, including comparisons with simple baselines on held-out data."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.functions.times import EPOCH
from tapeloom.models import anomalies, direction, regimes, trade_side
from tapeloom.models.logistic import LogisticModel
from tapeloom.plans import TRAIN_CUTOFF, learning
from tapeloom.schemas import STORED_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tests.comparison import assert_same_rows, expected_rows
from tests.rows import at, collect_dicts, frame, collect_tuples


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_direction_model_auc_meets_imbalance_baseline(spark, data_dir):
    scored = learning.mid_direction_model(spark, data_dir).toArrow()
    held_out = expected_rows("held_out_moves", data_dir)
    assert_same_rows(scored.drop("p_up"), held_out.drop("imbalance_5"))
    scored = scored.to_pandas()
    held_out = held_out.to_pandas()
    assert scored.p_up.between(0, 1).all()
    if len(held_out) >= 500:
        baseline_auc = area_under_curve(held_out.went_up, held_out.imbalance_5)
        assert area_under_curve(scored.went_up, scored.p_up) >= baseline_auc - 0.03


def test_reloaded_direction_model_scores_match_without_future_data(
    spark, sample_dir, tmp_path
):
    factors_df = Dataset(spark, sample_dir).history("factors")
    model = direction.train(direction.build_observations(factors_df), TRAIN_CUTOFF)
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LogisticModel.load(spark, str(tmp_path / "model"))
    assert loaded_model == model
    is_early = F.unix_seconds("event_ts") < TRAIN_CUTOFF.timestamp() + 10
    truncated_scores_df = direction.score(
        direction.build_observations(factors_df.where(is_early)),
        loaded_model,
        TRAIN_CUTOFF,
    )
    full_history_scores_df = direction.score(
        direction.build_observations(factors_df), model, TRAIN_CUTOFF
    ).where(is_early)
    assert not truncated_scores_df.isEmpty()
    assert_same_rows(
        truncated_scores_df.drop("went_up"), full_history_scores_df.drop("went_up")
    )


def test_model_trained_on_single_class_predicts_neutral_probability(spark, tmp_path):
    rising_rows = [
        {"event_ts": at(second), "mid_price": 10 + second, "imbalance_5": 0.5}
        for second in range(8)
    ]
    observations_df = direction.build_observations(
        frame(spark, STORED_SCHEMAS["factors"], rising_rows)
    )
    direction.train(observations_df, at(4)).save(spark, str(tmp_path / "model"))
    scored_df = direction.score(
        observations_df, LogisticModel.load(spark, str(tmp_path / "model")), at(4)
    )
    assert collect_tuples(scored_df, "p_up") == [(0.5,)] * 4


def test_side_model_accuracy_meets_quote_rule_baseline(spark, data_dir):
    predictions = learning.trade_side_model(spark, data_dir).toArrow()
    expected = expected_rows("held_out_trades", data_dir)
    assert_same_rows(predictions.drop("predicted_side"), expected.drop("by_quote"))
    assert set(predictions["predicted_side"].to_pylist()) <= {"buy", "sell"}
    predictions = predictions.to_pandas().dropna()
    expected = expected.to_pandas().dropna()
    if len(expected) >= 500:
        baseline_accuracy = (expected.by_quote == expected.known_side).mean()
        assert (
            predictions.predicted_side == predictions.known_side
        ).mean() >= baseline_accuracy - 0.03


def test_side_model_trains_only_on_labels_before_cutoff(spark):
    rng = random.Random(3)
    factor_rows = []
    trade_rows = []
    for second in range(400):
        imbalance = rng.choice([-0.8, 0.8])
        is_buy = (imbalance > 0) == (second < 300)
        factor_rows.append(
            {
                "event_ts": at(second),
                "mid_price": 10,
                "spread": 1,
                "imbalance_5": imbalance,
            }
        )
        trade_rows.append(
            {
                "event_ts": at(second),
                "price": 10,
                "amount": 1,
                "side": "buy" if is_buy else "sell",
            }
        )
    trades_df = frame(spark, STORED_SCHEMAS["trades"], trade_rows)
    factors_df = frame(spark, STORED_SCHEMAS["factors"], factor_rows)
    predictions = collect_dicts(
        trade_side.predict_sides(trades_df, factors_df, train_until=at(300))
    )
    assert len(predictions) == 100
    assert all(row["predicted_side"] != row["known_side"] for row in predictions)


def test_minutes_are_assigned_to_nearest_regime_centroid(spark, data_dir):
    assignments = learning.liquidity_regimes(spark, data_dir).toArrow()
    assert_same_rows(
        assignments.drop("regime"), expected_rows("liquidity_by_minute", data_dir)
    )
    minutes_pdf = assignments.to_pandas()
    assert set(minutes_pdf.regime) == {0, 1, 2, 3}
    features = minutes_pdf[regimes.FEATURE_COLUMNS]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(minutes_pdf.regime).mean().to_numpy()
    nearest_regime = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_regime == minutes_pdf.regime).mean() >= 0.97


@pytest.mark.parametrize("spreads", [[1], [1, 2], [1, 2, 1e3, 1e6]])
def test_regime_count_matches_distinct_point_count(spark, spreads):
    schema = dict.fromkeys(regimes.FEATURE_COLUMNS, "double")
    minutes_df = frame(
        spark,
        schema,
        [dict(zip(schema, (spread, 0.1, 0))) for spread in [1] * 200 + spreads],
    )
    model = regimes.Regimes.fit(minutes_df)
    assignments_df = model.assign(minutes_df)
    assert collect_tuples(assignments_df.distinct(), "regime", "spread_bps") == list(
        enumerate(spreads)
    )
    summary_df = model.describe(assignments_df).where("measure = 'spread_bps'")
    unscaled_df = summary_df.selectExpr(
        "regime_mean * scaling_deviation + scaling_mean as spread"
    )
    assert [
        spread for (spread,) in collect_tuples(unscaled_df, "spread")
    ] == pytest.approx(spreads)


def test_infinite_feature_value_gets_separate_regime(spark):
    schema = dict.fromkeys(regimes.FEATURE_COLUMNS, "double")
    spreads = [1.0, float("inf")]
    minutes_df = frame(
        spark, schema, [dict(zip(schema, (spread, 0, 0))) for spread in spreads]
    )
    assert collect_tuples(
        regimes.Regimes.fit(minutes_df).assign(minutes_df), "regime", "spread_bps"
    ) == list(enumerate(spreads))


def test_extreme_feature_values_stay_separate_and_empty_regimes_are_reseeded(spark):
    schema = dict.fromkeys(regimes.FEATURE_COLUMNS, "double")
    spreads = [1.0, 1e299, 5e299, 1e300]
    minutes_df = frame(
        spark, schema, [dict(zip(schema, (spread, 0, 0))) for spread in spreads]
    )
    collapsed_model = replace(
        regimes.Regimes.fit(minutes_df), centres=[[0.0, 0.0, 0.0]]
    )
    assert collect_tuples(
        collapsed_model.completed(minutes_df, 4).assign(minutes_df),
        "regime",
        "spread_bps",
    ) == list(enumerate(spreads))


def test_outages_are_flagged_by_scope_and_pause_yields_one_zero_score_row(spark):
    outage_minutes = {
        ("alder", "A"): {5, 10, 15, 16, 29},
        ("alder", "B"): {10, 15, 16},
        ("birch", "A"): {15, 16},
    }
    l2_rows = [
        {
            "exchange": exchange,
            "symbol": symbol,
            **dict.fromkeys(["event_ts", "receipt_ts"], at(second)),
        }
        for (exchange, symbol), minutes in outage_minutes.items()
        for second in range(0, 1800, 3)
        if second // 60 not in minutes
    ]
    l2_rows.append(
        {"exchange": "birch", "symbol": "A", "event_ts": EPOCH, "receipt_ts": EPOCH}
    )
    health_df = anomalies.compute_minute_health(
        frame(spark, STORED_SCHEMAS["l2"], l2_rows),
        frame(spark, STORED_SCHEMAS["trades"], []),
    )
    scored_rows = collect_dicts(
        anomalies.score_anomalies(health_df, anomalies.compute_baselines(health_df))
    )
    assert len(scored_rows) == 3 * 30 + 2
    (pause_row,) = [row for row in scored_rows if row["silence"] == "pause"]
    assert (pause_row["minutes"], pause_row["anomaly_score"]) == (
        at(0).timestamp() / 60 - 1,
        0,
    )
    scope_by_minute = {
        5: "instrument",
        10: "exchange",
        15: "collector",
        16: "collector",
        29: "instrument",
    }
    flagged_rows = [
        row for row in scored_rows if row["is_anomaly"] and row["minute_start"] != EPOCH
    ]
    assert {
        (row["exchange"], row["symbol"], row["minute_start"], row["cause"])
        for row in flagged_rows
    } == {
        (*instrument, at(minutes=minute), f"{scope_by_minute[minute]}_outage")
        for instrument in outage_minutes
        for minute in outage_minutes[instrument]
    }


def test_flags_exactly_the_injected_faults_with_their_causes(spark):
    faults = {5: "latency", 11: "message_rate", 17: "gap_rate", 23: "trade_lag"}
    rng = random.Random(5)
    l2_rows = []
    trade_rows = []
    seq_id = 0
    for minute in range(30):
        fault = faults.get(minute)
        for second in range(58 if fault == "message_rate" else rng.randint(0, 6), 60):
            seq_id += 3 if fault == "gap_rate" else 1
            delay = (0.9 if fault == "latency" else 0) + rng.uniform(0.01, 0.03)
            timestamps = {
                "event_ts": at(second, minutes=minute),
                "receipt_ts": at(second + delay, minutes=minute),
            }
            l2_rows.append({"seq_id": seq_id, **timestamps})
            trade_rows += [] if fault == "trade_lag" else [timestamps]
    health_df = anomalies.compute_minute_health(
        frame(spark, STORED_SCHEMAS["l2"], l2_rows),
        frame(spark, STORED_SCHEMAS["trades"], trade_rows),
    )
    flagged_df = anomalies.score_anomalies(
        health_df, anomalies.compute_baselines(health_df)
    ).where("is_anomaly")
    assert collect_tuples(flagged_df, "minute_start", "cause") == [
        (at(minutes=m), cause) for m, cause in faults.items()
    ]


def test_every_active_minute_gets_an_anomaly_score(spark, data_dir):
    keys = ["exchange", "symbol", "minute_start"]
    scored_df = learning.feed_anomaly_scores(spark, data_dir).where(
        "silence is null and anomaly_score between 0 and 1e9"
    )
    active_minutes = expected_rows("alignment_timeline", data_dir)
    assert_same_rows(scored_df.select(*keys), active_minutes.select(keys))
