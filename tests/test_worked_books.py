"""Test order book analytics against hand-computed results for short message sequences."""

import pytest

from tapeloom.analytics import books, distributions, levels, liquidity, sequences
from tapeloom.schemas import RAW_SCHEMAS
from tests.rows import at, delta, collect_metrics, frame, snapshot


def received_at(seconds: float) -> dict:
    return {"receipt_timestamp": at(seconds).timestamp()}


@pytest.fixture
def story(spark):
    return lambda *messages: frame(spark, RAW_SCHEMAS["book"], list(messages))


def test_as_of_book_includes_message_at_cutoff_and_all_earlier_arrivals(story):
    messages_df = story(
        snapshot([(9, 1), (8, 2)], [(11, 3)], **received_at(0)),
        delta([(9, 0)], **received_at(7)),
        delta([(7, 4)], **received_at(5)),
        delta([], [(10, 1)], **received_at(5.000001)),
    )
    assert collect_metrics(levels.rebuild_books_as_of(messages_df, at(5))) == [
        ("ask", 1, 11, 3),
        ("bid", 1, 8, 2),
        ("bid", 2, 7, 4),
    ]


def test_level_history_keeps_unchanged_levels_open_and_closes_those_missing_from_snapshot(
    story,
):
    messages_df = story(
        snapshot([(9, 1), (8, 2)], **received_at(0)),
        delta([(9, 5), (9, 1)], **received_at(1)),
        snapshot([(9, 1)], **received_at(3)),
        delta([(9, 4)], **received_at(-1)),
    )
    assert collect_metrics(levels.build_level_history(messages_df)) == [
        ("bid", 8, 1, 3, 2, 3_000_000),
        ("bid", 9, 1, 4, 1, -1_000_000),
        ("bid", 9, 4, None, 4, None),
    ]


def test_snapshot_drift_classifies_levels_as_matching_changed_missing_or_stale(story):
    later_snapshot = snapshot([(9, 1), (8, 5), (6, 1)], [(7, 1)])
    messages_df = story(
        delta([(1, 1)]),
        snapshot([(9, 1), (8, 2)]),
        delta([(7, 1)]),
        delta(),
        later_snapshot,
        later_snapshot,
    )
    assert collect_metrics(levels.compute_snapshot_drift(messages_df)) == [
        (5, 2, 1, 1, 2, 1),
        (6, 0, 4, 0, 0, 0),
    ]


def test_depth_filter_savings_count_deep_entries_but_not_removals(story):
    messages_df = story(
        snapshot([(9, 1)]),
        delta([(8, 1), (8, 2)]),
        delta([(1, 0), (9, 2), (5, None)]),
        delta(),
    )
    assert collect_metrics(
        books.compute_depth_filter_savings(messages_df, depth=1)
    ) == [(3, 4, 1, 2, 2, 0.5)]


def test_depth_filtered_book_misses_promoted_levels_and_deltas_with_null_timestamps(
    story,
):
    messages_df = story(
        snapshot([(9, 1), (8, 1), (7, 1)]),
        delta([(9, 0)]),
        delta(),
        delta([(7, 2)]),
        delta([(8, 3)], timestamp=None),
        snapshot(),
    )
    assert collect_metrics(
        books.compute_depth_filter_fidelity(messages_df, [1, 2], stored_depth=2)
    ) == [(1, 6, 1, 5, 1), (2, 6, 3, 2, 2)]


def test_depth_profile_averages_each_level_over_books_containing_it(story):
    messages_df = story(
        snapshot([(90, 1)]), delta([], [(110, 2)]), delta([(90, 3), (80, 5)])
    )
    expected = [
        ("ask", 1, 2, 2, 2, 1000),
        ("bid", 1, 2, 2, 2, 1000),
        ("bid", 2, 1, 5, 8, 2000),
    ]
    assert collect_metrics(books.compute_depth_profile(messages_df)) == expected


def test_order_flow_pressure_counts_unchanged_or_improved_prices(story):
    messages_df = story(
        snapshot([(9, 1)], [(12, 2)]),
        delta([(10, 4)], **received_at(59.9)),
        delta([], [(11, 8)], **received_at(60)),
    )
    assert collect_metrics(books.compute_order_flow(messages_df)) == [
        (at(0), 1, 4 + 2, 2),
        (at(60), 1, 4, 4 + 8),
    ]


def test_crossed_episodes_include_locked_books_and_span_snapshots(story):
    messages_df = story(
        snapshot([(10, 1)], [(10, 1)]),
        snapshot([(12, 1)], [(10, 1)]),
        delta([(12, 0)]),
        delta([(10, 1)]),
    )
    assert collect_metrics(books.find_crossed_book_episodes(messages_df)) == [
        (1, 2, 2, 2, "delta"),
        (4, 4, 1, 0, None),
    ]


def test_quote_joins_latest_book_as_of_its_receipt_time(spark, story):
    messages_df = story(
        snapshot([(9, 1)], [(12, 1)], **received_at(1)),
        delta([(10, 1)], **received_at(1)),
        snapshot(**received_at(3)),
    )
    quotes = [
        {"bid": bid, "ask": 15, **received_at(seconds)}
        for bid, seconds in [(10, 0), (10, 1), (0, 2), (10, 3)]
    ]
    assert collect_metrics(
        books.compare_tickers_to_books(
            messages_df, frame(spark, RAW_SCHEMAS["ticker"], quotes)
        )
    ) == [(3, 1, 1, 0, 3)]


def test_skipped_sequence_number_counts_as_filtered_only_if_received(story):
    deep_levels, top_levels = [(1, 1)], [(9, 2)]
    deltas = [
        delta(entries, sequence_number=seq_no)
        for seq_no, entries in [
            (2, deep_levels),
            (2, deep_levels),
            (3, top_levels),
            (5, deep_levels),
            (7, top_levels),
        ]
    ]
    assert collect_metrics(
        sequences.classify_sequence_gaps(
            story(snapshot(top_levels, sequence_number=1), *deltas), depth=1
        )
    ) == [(2, 1, 2, 2)]


def test_order_walks_the_book_and_may_not_fill(story):
    slippage_df = liquidity.estimate_slippage(
        story(snapshot([(8, 10), (-1, 99)], [(12, 5), (20, 3)]), delta([(12, 1)])),
        [60, 120],
    )
    assert collect_metrics(slippage_df) == [
        ("buy", 60, 1, 1, 2000, 2000),
        ("buy", 120, 1, 1, 5000, 5000),
        ("sell", 60, 1, 1, 2000, 2000),
        ("sell", 120, 1, 0, None, None),
    ]


def test_heavy_hitter_threshold_is_inclusive(story):
    messages_df = story(
        snapshot([(2, 1)] * 9),
        delta([(1, 1), (1, 0)], [(price, 1) for price in range(398)]),
    )
    assert collect_metrics(distributions.find_heavy_hitter_levels(messages_df)) == [
        ("bid", 1, 2, 400)
    ]
