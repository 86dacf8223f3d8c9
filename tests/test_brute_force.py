"""Check reports that cannot be expressed in SQL against pure-Python reference implementations."""

import random
import unicodedata
from collections import Counter

import pytest

from shareledger.jobs import reports
from shareledger.plans.control_sql import STAKES
from shareledger.plans.namesakes import duplicate_direct_holders
from tests.support import (
    assert_same_rows,
    make_ledger,
    collect_rows,
    collect_sorted,
    sql_rows,
    write_ledger,
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev[column] + (left_char != right_char),
                    prev[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_duplicate_direct_holders(spark):
    # Use a small alphabet so that most synthetic names are within one edit of another.
    rng = random.Random(1)
    alphabet = ["a", "A", "é", "é", "Ж", " ", ":", "\U0001d49c"]
    holders = [
        (
            n,
            rng.choice(["Ana", " ANA ", "Bo", " ", None]),
            "".join(rng.choices(alphabet, k=rng.randrange(5))),
        )
        for n in rng.sample(range(10_000), 400)
    ] + [
        (10_001, "Bo", "x" * 900),
        (10_002, "bo", "x" * 899 + "y"),
        (10_003, "Bo", None),
    ]

    def normalize(name: str | None) -> str:
        return unicodedata.normalize("NFC", (name or "").strip(" ")).lower()

    normalized = [
        (n, normalize(first), normalize(last))
        for n, first, last in holders
        if normalize(first) and normalize(last)
    ]
    expected = []
    for n, first, last in normalized:
        candidates = [
            (edit_distance(last, other_last), m)
            for m, other_first, other_last in normalized
            if m < n and other_first == first
        ]
        distance, match_id = min(candidates, default=(2, None))
        if distance <= 1:
            expected.append((n, match_id, distance))
    duplicates_df = duplicate_direct_holders(make_ledger(spark, direct_holder=holders))
    assert collect_sorted(duplicates_df) == sorted(expected)


def control_by_brute_force(ledger_dir: str) -> list[tuple]:
    stakes, rows = sql_rows(STAKES, ledger_dir), []
    total_shares = {company: total for _, company, _, total in stakes}
    direct_shares = {(holder, company): shares for holder, company, shares, _ in stakes}
    for controller in {holder for holder, _ in direct_shares}:
        bloc, controlled = set(), set()
        while bloc != controlled | {controller}:
            bloc, pooled = controlled | {controller}, Counter()
            for (holder, company), shares in direct_shares.items():
                pooled[company] += shares if holder in bloc else 0
            controlled = {
                c for c in pooled if 2 * pooled[c] > total_shares[c] and c != controller
            }
        rows += [
            (controller, c, direct_shares.get((controller, c), 0), pooled[c])
            for c in controlled
        ]
    return rows


def test_joint_control_through_pooled_stakes_chains_and_cycles(spark, tmp_path):
    owners = {
        1: {90: 51, 91: 49},
        2: {
            90: 30,
            1: 21,
            91: 49,
        },  # Holder 90 has a majority only jointly with company 1.
        3: {2: 100},
        4: {3: 26, 1: 25, 5: 49},
        5: {4: 25, 90: 25, 92: 50},  # Exactly half is not control.
        6: {7: 60, 93: 40},  # Companies 6 and 7 control each other.
        7: {6: 60, 93: 40},
        8: {6: 30, 7: 30, 93: 40},
    }
    holdings = [
        (company, holder, n)
        for company in owners
        for holder, n in owners[company].items()
    ]
    ledger_dir = write_ledger(
        tmp_path,
        company=[(company, "Issuer", None, company) for company in owners],
        trade=[
            (i, c, "2024-01-01", n, None, None, holder, c)
            for i, (c, holder, n) in enumerate(holdings)
        ],
    )
    actual = collect_sorted(reports.joint_company_control(spark, ledger_dir))
    assert [row[1] for row in actual if row[0] == 90] == [1, 2, 3, 4]
    assert_same_rows(actual, control_by_brute_force(ledger_dir))


def test_joint_control_on_sample_ledger(spark, data_dir):
    ledger_dir = str(data_dir / "sf0.001")
    actual = collect_rows(reports.joint_company_control(spark, ledger_dir))
    assert_same_rows(actual, control_by_brute_force(ledger_dir))


def test_trader_centrality(spark, awkward_dir):
    edges = sql_rows(
        """SELECT seller_id, buyer_id FROM trade
        WHERE stock_ex_id IS NOT NULL AND seller_id <> buyer_id""",
        awkward_dir,
    )
    out_degree = Counter(seller for seller, _ in edges)
    holders = {holder for edge in edges for holder in edge}
    scores = dict.fromkeys(holders, 1 / len(holders))
    for _ in range(200):
        contribs = Counter()
        for seller, buyer in edges:
            contribs[buyer] += 0.85 * scores[seller] / out_degree[seller]
        scores = {
            holder: contribs[holder] + (1 - contribs.total()) / len(holders)
            for holder in holders
        }
    actual = dict(collect_rows(reports.trader_centrality(spark, awkward_dir)))
    assert actual == pytest.approx(scores, rel=1e-3)
