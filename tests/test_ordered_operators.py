"""Tests that operators computed over slices match a single pass over each key."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeloom.operators.asof import asof_join
from tapeloom.operators.kernels.rate_limit import follow_routes, slice_routes
from tapeloom.operators.quantiles import (
    nearest_rank_percentile,
    build_cumulative_histogram,
)
from tapeloom.operators.slices import (
    COPY_NO_COL,
    MIN_ROWS_SETTING,
    Slices,
    agg_following,
    before,
    next_row,
    agg_from_current,
    previous_row,
    agg_through_current,
)
from tapeloom.operators.throttle import throttle
from tests import brute_force
from tests.rows import at, frame, collect_tuples


def test_running_aggregates_match_native_window_functions(spark, as_if_huge):
    df = spark.range(-300, 300).selectExpr(
        "if(id % 3 = 0, null, string(id % 3)) as key",
        "id",
        "nullif(pmod(hash(id), 9), 0) as value",
    )
    slices = Slices.balanced(df, ["key"], ["id"])
    assert slices.cuts
    result_df = slices.running(
        df,
        a=before(F.sum, "value"),
        b=agg_through_current(F.max, "value"),
        c=agg_following(F.min, "value"),
        d=agg_from_current(F.sum, "value"),
        e=previous_row("id", "value"),
        f=next_row("id", "value"),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        "a": F.sum("value").over(window.rowsBetween(-1000, -1)),
        "b": F.max("value").over(window.rowsBetween(-1000, 0)),
        "c": F.min("value").over(window.rowsBetween(1, 1000)),
        "d": F.sum("value").over(window.rowsBetween(0, 1000)),
        "e": F.lag(F.struct("id", "value")).over(window),
        "f": F.lead(F.struct("id", "value")).over(window),
    }
    assert (
        result_df.orderBy("id").collect()
        == df.withColumns(expected_columns).orderBy("id").collect()
    )


@pytest.mark.parametrize(
    "time",
    ["id * id", "timestamp_micros(if(id % 3 = 0, 5, id))"],
    ids=["uneven", "all copies"],
)
def test_only_skewed_key_is_split_into_balanced_slices(spark, configure, time):
    configure(MIN_ROWS_SETTING, 1000)
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 500) as key", f"{time} as t", f"id as {COPY_NO_COL}"
    )
    slices = Slices.balanced(df, ["key"], ["t", COPY_NO_COL])
    max_slice_size = (
        slices.label(df).groupBy(*slices.groups).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < num_rows / 16
    assert collect_tuples(df.filter(slices.is_cut).select("key").distinct(), "key") == [
        (-1,)
    ]


@pytest.mark.parametrize("interval", [3, 40, 2000])
def test_throttle_matches_sequential_rate_limit_across_slices(
    spark, as_if_huge, interval
):
    rng, rows = random.Random(interval), []
    steps_by_key = {
        "steady": [1],
        "jittery": [0, 1, 5, -4],
        "leaping": [1] * 30 + [300, -280],
        "stuck": [0],
    }
    for key, steps in steps_by_key.items():
        time_us = 0
        for _ in range(300):
            time_us += rng.choice(steps)
            rows.append((key, len(rows), time_us))
    schema = {"key": "string", "number": "bigint", "time": "timestamp"}
    events_df = frame(
        spark,
        schema,
        [dict(zip(schema, (k, n, at(microseconds=t)))) for k, n, t in rows],
    )
    throttled_df = throttle(
        events_df, Slices.balanced(events_df, ["key"], ["number"]), "time", interval
    )
    assert [number for (number,) in collect_tuples(throttled_df, "number")] == sorted(
        brute_force.apply_rate_limit(rows, interval)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 60), min_size=1), min_size=1), st.integers(1, 25)
)
def test_rate_limit_is_independent_of_slice_boundaries(slices, interval):
    running_max, kernel_rows = None, []
    for slice_id, timestamps in enumerate(slices):
        newer_timestamps = [
            ts for ts in timestamps if running_max is None or ts > running_max
        ]
        if newer_timestamps:
            kernel_rows += [
                {"slice": slice_id, "key": 0, "moment": ts, "floor": running_max}
                for ts in newer_timestamps
            ]
            running_max = max(newer_timestamps)
    table = pa.Table.from_pylist(kernel_rows)
    for kernel in (slice_routes, follow_routes):
        table = pa.Table.from_batches(
            kernel(table.to_batches(3), groups=["slice", "key"], interval=interval)
        )
    columns = table.to_pydict()
    due_by_slice = dict(zip(columns["slice"], columns["due"]))

    rows = [
        (n, (n, position), ts)
        for n, timestamps in enumerate(slices)
        for position, ts in enumerate(timestamps)
    ]
    sliced_result = brute_force.apply_rate_limit(
        [row for row in rows if row[2] >= due_by_slice.get(row[0], 999)], interval
    )
    assert sliced_result == brute_force.apply_rate_limit(
        [("all", *row[1:]) for row in rows], interval
    )


def test_asof_join_ignores_future_and_stale_rows(spark):
    schema = {"symbol": "string", "time": "timestamp", "value": "double"}
    states_df = frame(
        spark,
        schema,
        [{"time": at(1), "value": 2}, {"time": at(1), "value": 3}, {"value": 9}],
    )
    timestamps = [None, at(0.999999), at(1), at(1), at(5.999999), at(6)]
    events_df = frame(spark, schema, [{"time": ts} for ts in timestamps]).drop("value")
    joined_df = asof_join(
        events_df, ["symbol"], "time", within=5_000_000, state=states_df
    )
    assert collect_tuples(joined_df, "time", "state.value") == list(
        zip(timestamps, [None, None, 3, 3, 3, None])
    )


@pytest.mark.parametrize("all_history", [False, True])
def test_percentiles_are_exact_over_a_wide_range_of_values(
    spark, as_if_huge, all_history
):
    df = spark.range(1, 201).selectExpr(
        "'all' as key", "(id div 2 - 50) * 100000 as value"
    )
    histogram = build_cumulative_histogram(
        df, ["key"], "value", all_history=all_history
    )
    percentile_exprs = [
        nearest_rank_percentile("value", percent) for percent in (1, 50, 99, 100)
    ]
    assert tuple(histogram.agg(*percentile_exprs).first()) == (
        -4900000,
        0,
        4900000,
        5000000,
    )
