"""Check halt replay for skewed listings, too large for one task, against a sequential replay.

All prices are synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from shareledger.jobs import streams
from shareledger.operators.graphs import traverse_paths
from shareledger.operators.ordered import MIN_SEGMENT_ROWS
from shareledger.streaming.halt_replay import CLOSING, POSTED, HaltRule
from shareledger.streaming.halts_sql import TRADING_HALTS
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
    write_files,
    write_ledger,
)

LISTING_SCHEMA = "stock_id long, stock_ex_id long"
RULE = HaltRule(percent=10, duration=50)


def replay_sequentially(stock, quotes, reference=None, last_halt=None):
    for time, cents in sorted(quotes):
        is_halted = last_halt is not None and time - last_halt < RULE.duration
        triggers_halt = (
            not is_halted
            and reference is not None
            and 10 * abs(cents - reference) >= reference
        )
        halt_start = time if triggers_halt else last_halt if is_halted else None
        yield stock, POSTED, time, reference, last_halt, halt_start
        reference = reference if is_halted else cents
        last_halt = time if triggers_halt else last_halt
    yield stock, CLOSING, None, reference, last_halt, None


def test_skewed_listings_are_segmented_and_match_sequential_replay(spark, monkeypatch):
    rng, high_price = Random(1), 9 * 10**17

    def make_quotes(prices, count=400):
        return [
            (time, rng.choice(prices)) for time in rng.sample(range(-300, 400), count)
        ]

    quotes = {
        1: make_quotes(range(50, 150)),
        2: make_quotes([100] * 60 + [90, 91, 109, 110]),
        3: make_quotes([100, 101]),
        4: make_quotes(
            [high_price] * 30
            + [high_price + high_price // 10, high_price + high_price // 10 - 1]
        ),
        5: make_quotes([100, 101]),
        6: make_quotes([100, 120], count=3),
    }
    initial_states = {1: (100, -320), 2: (100, -900), 5: (200, None), 6: (100, -310)}
    sequential_inputs, original = [], HaltRule._walked
    monkeypatch.setattr(
        HaltRule,
        "_walked",
        lambda *args: sequential_inputs.append(args[1]) or original(*args),
    )
    with settings(spark, {MIN_SEGMENT_ROWS: 5}):
        replayed_df = RULE.replay(
            make_df(
                spark,
                f"{LISTING_SCHEMA}, reference long, last_halt long",
                [(stock, 1, *state) for stock, state in initial_states.items()],
            ),
            make_df(
                spark,
                f"{LISTING_SCHEMA}, time long, cents long",
                [(stock, 1, *row) for stock, rows in quotes.items() for row in rows],
            ),
        )
    expected = [
        row
        for stock, rows in quotes.items()
        for row in replay_sequentially(stock, rows, *initial_states.get(stock, ()))
    ]
    actual = collect_sorted(
        replayed_df, "stock_id", "step", "time", "reference", "last_halt", "halt"
    )
    assert actual == sort_rows(expected)
    assert set(collect_sorted(*sequential_inputs, "stock_id")) == {(6,)}


def test_late_arriving_quotes_update_halts_of_skewed_listing(spark, tmp_path):
    rng = Random(2)
    prices = [
        (
            stock,
            1,
            rng.randint(99, 112),
            datetime(2024, 3, 8) + timedelta(minutes=15 * step),
        )
        for step in range(600)
        for stock in rng.choices([11, 12], [50, 1], k=2)
    ]
    on_time_batch = prices[:400] + prices[400::2]
    late_batch = prices[401::2]
    write_files(
        tmp_path / "stock_price.parquet", "stock_price", on_time_batch, late_batch
    )
    ledger_dir = write_ledger(tmp_path)
    with settings(spark, {MIN_SEGMENT_ROWS: 5}):
        halts_df = streams.stream_trading_halts(spark, ledger_dir, batch_bytes=1)
    assert_matches_sql(halts_df, TRADING_HALTS, ledger_dir)


def test_merging_paths_are_fully_traversed(spark):
    rng, start_nodes = Random(3), {0, 1, 40, 99}
    successors = {
        node: node + rng.randint(1, 5) if node < 95 else None for node in range(100)
    }
    expected = set()
    for node in start_nodes:
        while node is not None:
            expected.add((node,))
            node = successors[node]
    schema = "node long, next long, start boolean"
    nodes_df = make_df(
        spark,
        schema,
        [
            (node, successor, node in start_nodes)
            for node, successor in successors.items()
        ],
    )
    assert collect_sorted(traverse_paths(nodes_df)) == sorted(expected)
    assert traverse_paths(make_df(spark, schema, [])).isEmpty()
