"""Tests for order book replay, depth filtering, factors and checksums."""

import zlib
from collections import defaultdict
from itertools import groupby, zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.analytics import liquidity
from tapeloom.analytics.books import compute_depth_filter_fidelity
from tapeloom.analytics.checksums import audit_checksums
from tapeloom.config import EXCHANGES
from tapeloom.functions.levels import imbalance
from tapeloom.operators import book_replay, slices
from tapeloom.operators.book_replay import slice_messages, replay
from tapeloom.operators.book_state import build_final_books
from tapeloom.operators.normalize import (
    compute_book_factors,
    to_factor_rows,
    to_level_rows,
    lowercase_exchange,
    replay_for_datatypes,
)
from tapeloom.plans.books import (
    book_checksum_validation,
    filtered_book_fidelity,
    market_order_cost,
)
from tapeloom.schemas import RAW_SCHEMAS
from tapeloom.sources.dataset import Dataset
from tests import brute_force
from tests.comparison import assert_same_rows, expected_rows
from tests.rows import at, delta, collect_dicts, frame, snapshot, collect_tuples

BOOK_MESSAGES = [
    delta([(7, 7)]),
    snapshot([(100, 1), (99, 2), (98, 3)], [(101, 1), (102, 4)]),
    delta([(98, 5)]),
    delta([(100, 0), (50, 0)]),
    delta([], [(100.5, 2), (102, 7)]),
    delta([(99.5, 1), (99.5, 0), (99, 3), (99, 4)]),
    delta(),
    snapshot([(90, 1)]),
]


def to_pairs(levels: list[dict]) -> list[tuple]:
    return [tuple(level.values()) for level in levels]


def test_deeper_level_is_promoted_when_better_level_is_removed(spark):
    books = collect_dicts(
        replay(
            frame(spark, RAW_SCHEMAS["book"], BOOK_MESSAGES), top=2, before=True
        ).filter("msg_no in (1, 2, 4)")
    )
    assert [
        (to_pairs(book["bids_before"]), to_pairs(book["bids"])) for book in books
    ] == [
        ([], [(100, 1), (99, 2)]),
        ([(100, 1), (99, 2)], [(99, 2), (98, 5)]),
    ]


def test_depth_filter_keeps_removals_and_prices_within_depth_after_update(spark):
    rows = to_level_rows(
        replay_for_datatypes(
            frame(spark, RAW_SCHEMAS["book"], BOOK_MESSAGES), ["l2"], depth=2
        )
    )
    assert collect_tuples(rows, "msg_no", "type", "side", "price", "amount") == [
        (2, "snapshot", "ask", 101, 1),
        (2, "snapshot", "ask", 102, 4),
        (2, "snapshot", "bid", 99, 2),
        (2, "snapshot", "bid", 100, 1),
        (4, "delta", "bid", 50, 0),
        (4, "delta", "bid", 100, 0),
        (5, "delta", "ask", 100.5, 2),
        (6, "delta", "bid", 99, 3),
        (6, "delta", "bid", 99, 4),
        (6, "delta", "bid", 99.5, 0),
        (8, "snapshot", "bid", 90, 1),
    ]


def test_factors_use_top_five_levels_and_allow_crossed_books(spark):
    messages = [
        snapshot(
            [(100 - i, i + 1) for i in range(6)], [(101 + i, 1) for i in range(6)]
        ),
        snapshot([(102, 3)], [(101, 1)]),
        snapshot([(102, 3)]),
    ]
    factors = compute_book_factors(
        replay_for_datatypes(frame(spark, RAW_SCHEMAS["book"], messages), ["factors"])
    )
    assert collect_tuples(
        factors, "best_bid", "best_ask", "mid_price", "spread", "imbalance_5"
    ) == [
        (100, 101, 100.5, 1, 0.5),
        (102, 101, 101.5, -1, 0.5),
    ]
    assert spark.range(1).select(imbalance("0d", "0d")).first()[0] == 0


def test_one_sided_book_does_not_reset_factor_throttle(spark):
    messages = [
        snapshot(
            [(1, 1)],
            [] if seconds == 2.5 else [(2, 1)],
            receipt_timestamp=at(seconds).timestamp(),
        )
        for seconds in (0.5, 1.25, 1.5, 2.25, 2.5, 2.75, 3.5)
    ]
    rows = to_factor_rows(frame(spark, RAW_SCHEMAS["book"], messages))
    assert collect_tuples(rows, "receipt_ts") == [(at(0.5),), (at(1.5),), (at(2.75),)]


def test_dyadic_ranges_cover_each_slice_once_with_few_aligned_spans(spark):
    ranges = [
        (start, start + length)
        for start in (-(2**61), *range(-9, 9), 2**61)
        for length in (*range(20), 5000)
    ]
    spans_col = F.array_compact(
        book_replay._split_dyadic_ranges(F.col("start"), F.col("end"))
    )
    for start, end, spans in (
        spark.createDataFrame(ranges, "start long, end long")
        .select("*", spans_col)
        .collect()
    ):
        assert [
            i for first, last in sorted(spans) for i in range(first, last + 1)
        ] == list(range(start, end))
        assert all(first % (last - first + 1) == 0 for first, last in spans)
        assert len(spans) <= 2 * (end - start).bit_length()


@pytest.mark.parametrize(
    "kept", ["true", "not is_snapshot or msg_no < 2e10"], ids=["many", "early"]
)
def test_sliced_replay_matches_brute_force_regardless_of_snapshot_frequency(
    spark, awkward_dir, as_if_huge, kept
):
    messages = (
        lowercase_exchange(Dataset(spark, awkward_dir).raw("book"))
        .filter(kept)
        .repartition(5)
    )
    assert slice_messages(messages).cuts
    expected = list(brute_force.books(collect_dicts(messages)))

    for top in (2, 1000):
        replayed = {
            row["msg_no"]: [to_pairs(row["bids"]), to_pairs(row["asks"])]
            for row in collect_dicts(replay(messages, top=top))
        }
        assert replayed == {
            message["msg_no"]: [side[:top] for side in book.values()]
            for message, book in expected
        }

    final_books = {
        (message["exchange"], message["symbol"]): book for message, book in expected
    }
    levels = build_final_books(messages).filter("side is not null")
    assert collect_tuples(levels, *levels.columns) == sorted(
        (*key, side[:-1], *level)
        for key, book in final_books.items()
        for side in book
        for level in book[side]
    )


def test_replay_is_correct_and_plannable_with_cluster_scale_slice_count(
    spark, sample_dir, configure, monkeypatch
):
    messages = lowercase_exchange(Dataset(spark, sample_dir).raw("book")).withColumns(
        {side: F.slice(side, 1, 2) for side in ("bids", "asks")}
    )
    expected = replay(messages, top=1).toArrow()
    configure(slices.MIN_ROWS_SETTING, 2)
    monkeypatch.setattr(slices, "SLICES_PER_PARTITION", 4000)
    message_slices = slice_messages(messages)
    assert len(message_slices.cuts) > 4000
    assert_same_rows(replay(messages, top=1, slices=message_slices), expected)


def signed_crc(book: dict) -> str:
    levels = [
        level
        for pair in zip_longest(book["bids"][:25], book["asks"][:25])
        for level in pair
        if level
    ]
    text = ":".join(
        np.format_float_positional(number, trim="-")
        for level in levels
        for number in level
    )
    return str(np.uint32(zlib.crc32(text.encode())).view(np.int32))


def test_checksums_detect_dropped_delta_until_next_snapshot(spark):
    messages = [
        snapshot([(0.00001234, 2.5e7)], [(61343.6 + i, 0.001) for i in range(30)]),
        delta([(0.5, 10000000.25)]),
        delta([], [(61343.6, 0)]),
        delta(),
        snapshot([(100, 1)]),
    ]
    books = brute_force.books(
        collect_dicts(frame(spark, RAW_SCHEMAS["book"], messages))
    )
    valid = [{**message, "checksum": signed_crc(book)} for message, book in books]
    lossy = [
        {**message, "symbol": "LOSSY"} for message in valid if message["msg_no"] != 2
    ]
    mismatched = [{**message, "symbol": "OTHER", "checksum": "1"} for message in valid]
    no_checksum = [
        {**message, "symbol": "SILENT", "checksum": None} for message in valid
    ]
    single_match = [
        {**message, "symbol": "LUCKY"} for message in (*mismatched[:4], valid[4])
    ]
    audit = audit_checksums(
        frame(
            spark,
            RAW_SCHEMAS["book"],
            valid + lossy + mismatched + no_checksum + single_match,
        )
    )
    assert [
        verdict for *_, verdict in collect_tuples(audit, "symbol", "msg_no", "verdict")
    ] == [
        *["ok"] * 5,
        *["ok", "drifted", "drifted", "ok"],
        *["unverifiable"] * 10,
    ]


def test_checksum_avoids_scientific_notation_and_is_zero_for_empty_book(spark):
    messages = frame(
        spark,
        RAW_SCHEMAS["book"],
        [snapshot([(2e23, 1e-20)], checksum=""), {"is_snapshot": True, "checksum": ""}],
    )
    crc = zlib.crc32(f"2{'0' * 23}:0.{'0' * 19}1".encode())
    assert collect_tuples(audit_checksums(messages), "msg_no", "computed_checksum") == [
        (1, str(np.uint32(crc).view("i4"))),
        (2, "0"),
    ]


def test_all_replayed_checksums_match_brute_force(spark, data_dir):
    books = brute_force.books(collect_dicts(Dataset(spark, data_dir).raw("book")))
    expected = [
        (message["msg_no"], signed_crc(book))
        for message, book in books
        if message["checksum"] is not None
    ]
    assert (
        collect_tuples(
            book_checksum_validation(spark, data_dir), "msg_no", "computed_checksum"
        )
        == expected
    )


def test_order_costs_match_level_by_level_sums(spark, data_dir):
    assert_same_rows(
        market_order_cost(spark, data_dir),
        expected_rows("order_costs_by_level", data_dir),
        absolute=1e-6,
    )


def test_slippage_uses_full_depth_without_levels_in_replay_output(
    spark, as_if_huge, monkeypatch
):
    replay_outputs = []

    def replay_spy(*args, **kwargs):
        replay_outputs.append(replay(*args, **kwargs))
        return replay_outputs[-1]

    monkeypatch.setattr(liquidity, "replay", replay_spy)
    asks = [(price, 1) for price in range(3, 5003)]
    messages = [
        snapshot([(1, 3), (0, 9), (-1, 9)], asks),
        *(delta([], [(9000, amount)]) for amount in range(99)),
    ]
    deep_notional = sum(range(3, 4003))
    costs = liquidity.estimate_slippage(
        frame(spark, RAW_SCHEMAS["book"], messages), [3, deep_notional, 10**9]
    )
    assert collect_tuples(
        costs, "side", "notional", "books", "filled", "mean_cost_bps"
    ) == [
        ("buy", 3, 100, 100, 5000),
        ("buy", deep_notional, 100, 100, 10000 * (2002.5 - 2) / 2),
        ("buy", 10**9, 100, 0, None),
        ("sell", 3, 100, 100, 5000),
        ("sell", deep_notional, 100, 0, None),
        ("sell", 10**9, 100, 0, None),
    ]
    assert replay_outputs[0].toArrow().nbytes < 300 * len(messages)


def test_fidelity_matches_brute_force_replay_of_stored_rows(spark, data_dir):
    messages = [
        row
        for row in collect_dicts(Dataset(spark, data_dir).raw("book"))
        if row["exchange"].lower() in EXCHANGES
    ]
    full_books = list(brute_force.books(messages))
    filtered_books = brute_force.books(
        [
            brute_force.filter_stored_entries(message, book)
            for message, book in full_books
        ]
    )
    checks_by_key = defaultdict(list)
    for (message, full_book), (_, filtered_book) in zip(
        full_books, filtered_books, strict=True
    ):
        for depth in (1, 5, 30):
            is_mismatch = any(
                full_book[side][:depth] != filtered_book[side][:depth]
                for side in full_book
            )
            checks_by_key[message["exchange"].lower(), message["symbol"], depth].append(
                (message["msg_no"], is_mismatch)
            )
    expected = []
    for key, checks in sorted(checks_by_key.items()):
        runs = [
            [msg_no for msg_no, _ in run]
            for is_mismatch, run in groupby(checks, key=lambda check: check[1])
            if is_mismatch
        ]
        expected.append(
            (
                *key,
                len(checks),
                sum(map(len, runs)),
                runs[0][0] if runs else None,
                max(map(len, [[], *runs])),
            )
        )
    result = filtered_book_fidelity(spark, data_dir)
    assert collect_tuples(result, *result.columns) == expected


def test_fidelity_compares_books_without_levels_in_replay_output(spark, monkeypatch):
    replay_outputs = []

    def replay_spy(*args, **kwargs):
        replay_outputs.append(replay(*args, **kwargs))
        return replay_outputs[-1]

    monkeypatch.setattr("tapeloom.analytics.books.replay", replay_spy)
    messages = [
        snapshot([(price, 1) for price in range(40)]),
        *(delta([(39, amount)]) for amount in range(1, 100)),
    ]
    assert (
        collect_tuples(
            compute_depth_filter_fidelity(frame(spark, RAW_SCHEMAS["book"], messages)),
            "messages",
            "wrong_books",
        )
        == [(100, 0)] * 3
    )
    assert max(books.toArrow().nbytes for books in replay_outputs) < 200 * len(messages)


def test_fidelity_distinguishes_similar_books_and_handles_edge_cases(spark):
    def dropped_delta(bids=(), asks=()):
        return delta(bids, asks, timestamp=None)

    messages_by_symbol = {
        None: [snapshot([(1, 1)]), dropped_delta([(1, 2)])],
        "amounts swapped": [
            snapshot([(2, 3), (1, 4)]),
            dropped_delta([(2, 4), (1, 3)]),
        ],
        "incomplete": [
            snapshot(),
            dropped_delta([(1, None), (None, 1), (float("nan"), 1)]),
        ],
        "last digit": [snapshot([(2, 1), (1, 1)]), dropped_delta([(1, 1 + 2**-52)])],
        "other side": [snapshot([(5, 1)]), dropped_delta([(5, 0)], [(-5, 1)])],
        "price for amount": [snapshot([(2, 3)]), dropped_delta([(2, 0), (3, 2)])],
        "repeated": [snapshot(), *[{**dropped_delta([(1, 1)]), "msg_no": 99}] * 2],
        "signed zero": [snapshot([(0.0, 1)]), dropped_delta([(0.0, 0), (-0.0, 1)])],
        "unopened": [delta([(1, 1)])],
    }
    rows = [
        {**message, "symbol": symbol}
        for symbol, messages in messages_by_symbol.items()
        for message in messages
    ]
    assert collect_tuples(
        compute_depth_filter_fidelity(frame(spark, RAW_SCHEMAS["book"], rows), [2]),
        "symbol",
        "messages",
        "wrong_books",
    ) == [
        (None, 2, 1),
        ("amounts swapped", 2, 1),
        ("incomplete", 2, 0),
        ("last digit", 2, 1),
        ("other side", 2, 1),
        ("price for amount", 2, 1),
        ("repeated", 3, 2),
        ("signed zero", 2, 0),
    ]
