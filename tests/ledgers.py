"""Small test ledgers. All names and figures are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

# Only seven trades, so every expected result can be calculated by hand.
WORKED_EXAMPLE = {
    "currency": [(1, "Dollar", "USD"), (2, "Euro", "EUR"), (3, "Yen", "JPY")],
    "currency_conversion": [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (2, 1, 1.25),
        (3, 1, 0.0085),
    ],
    "place": [(1, "Osaka", "Japan"), (2, "Lyon", "France")],
    "stock_exchange": [
        (1, "North", "N", 1),
        (2, "West", "W", 2),
        (3, "East", "E", 3),
        (4, "South", "S", 1),
    ],
    "company": [
        (1, "Acme", 1, 11, 50, 3),
        (2, "Birch", 2, 12, 20, 1),
        (3, "Cedar", 2, 13, 10, 2),
        (4, "Dune", 1),
    ],
    "direct_holder": [(5, "Ana", "Ito"), (6, "Bo", "Kim"), (7, "Cy", "Lee")],
    "shareholder": [(n, "Company" if n <= 4 else "Direct_Holder") for n in range(1, 8)],
    "shares_authorized": [
        (11, "2019-01-01", "2020-01-01", 100_000),
        (11, "2020-01-01", None, 200_000),
        (12, "2020-01-01", None, 1_000_000),
        (13, "2020-01-01", None, 5000),
    ],
    "stock_listing": [(11, 1, "AC"), (11, 2, "ACW"), (12, 1, "BI"), (13, 3, "CE")],
    "trade": [
        (1, 11, "2020-01-02 09:00:00", 120_000, None, None, 5, 1),
        (2, 11, "2020-03-05 10:05:50", 60_000, 1, 1000, 6, 5),
        (3, 11, "2020-03-05 10:47:09", 60_000, 2, 800, 2, 6),
        (4, 11, "2020-02-01 12:00:00", 10_000, 1, 200, 1, 5),
        (5, 12, "2020-01-03 09:00:00", 60_050, None, None, 6, 2),
        (6, 12, "2020-04-01 11:30:00", 50_000, 1, 900, 5, 6),
        (7, 12, "2020-05-06 15:20:30", 100, None, None, None, 7),
    ],
}

_FIRST_NAMES = ["Ana", "ana ", "Bo", "Éva", "", None]
_LAST_NAMES = ["Ito", "Itto", "Kim", "Ким", "", None]
_COMPANY_NAMES = [*"ABCDEFGHIJ", 'Twin, "Ltd"', 'Twin, "Ltd"', "", None]
_NEW_COMPANY_NAMES = [*"PQRSTU", "A", ""]
_EXCHANGE_NAMES = ["Korvane Stock Exchange", "West", "East", "Twin", "Twin"]
_CURRENCY_NAMES = ["Dollar", "Euro", "Yen", "Crown", "Crown"]
_STOCKS = range(3, 13)
# Dates around a year boundary, a leap day, a DST spring-forward transition, and mid-month.
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-10",
    "2024-04-15",
    "2024-05-01",
]


def edge_case_tables(seed: int) -> dict[str, list]:
    """Generate a random low-cardinality ledger with many ties, nulls and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_time() -> datetime:
        offset = timedelta(
            minutes=30 * rng.randrange(8), microseconds=pick([0, 0, 0, 1, 59_500_000])
        )
        return datetime.fromisoformat(pick(_DAYS)) + offset

    stock_ids = [*rng.sample(_STOCKS, 9), *[None] * 5]
    company_names = rng.sample(_COMPANY_NAMES, len(_COMPANY_NAMES))
    rates = [0.004999, 0.005, 1, 1.25, 9999.995]
    return {
        "currency": [(n, name, f"C{n}") for n, name in enumerate(_CURRENCY_NAMES, 1)],
        "currency_conversion": [
            (*pair, pick(rates))
            for pair in product(range(1, 7), repeat=2)
            if rng.random() < 0.7
        ],
        "place": [(1, "Osaka", "Japan"), (2, "Lyon", "France"), (3, "Lyon", "France")],
        "stock_exchange": [
            (n, name, f"X{n}", pick([1, 2, 3, 6]))
            for n, name in enumerate(_EXCHANGE_NAMES, 1)
        ],
        "company": [
            (
                n,
                name,
                pick([1, 2, 9, None]),
                stock,
                pick([1, 7.77, 10_000, None]),
                pick([1, 2, None]),
            )
            for n, (name, stock) in enumerate(zip(company_names, stock_ids), 1)
        ],
        "direct_holder": [
            (n, pick(_FIRST_NAMES), pick(_LAST_NAMES)) for n in [2, *range(15, 24)]
        ],
        "shareholder": [
            (n, "Company" if n < 14 else "Direct_Holder")
            for n in range(1, 24)
            if n not in (4, 16)
        ],
        "shares_authorized": [
            (
                stock,
                start,
                pick([None, random_time(), random_time()]),
                pick([None, 0, 50, 9000, 9000, 9000, 9000]),
            )
            for stock in _STOCKS
            for start in sorted({random_time() for _ in range(3)})
        ],
        "stock_listing": [
            (*pair, pick(["AB", "ab", "CD", None]))
            for pair in product(_STOCKS, range(1, 7))
            if rng.random() < 0.6
        ],
        "stock_price": [
            (
                pick([3, 3, pick(_STOCKS)]),
                pick([1, 1, 2, 3]),
                pick([None, 0, 2, 2.5, 40]),
                random_time(),
                end,
            )
            for end in (
                pick([None, random_time(), random_time(), random_time()])
                for _ in range(300)
            )
        ],
        "trade": _edge_case_trades(rng, random_time),
        "ledger_request": _edge_case_requests(rng),
    }


def extreme_value_tables(seed: int) -> dict[str, list]:
    """Generate an edge-case ledger with some trade shares and prices at their decimal limits."""
    rng = random.Random(seed)
    tables = edge_case_tables(seed)

    def maybe_use_extreme(extreme: str, original):
        return (
            rng.choice([extreme, extreme, f"-{extreme}"])
            if rng.random() < 0.03
            else original
        )

    tables["trade"] = [
        (
            -trade_id,
            stock,
            time,
            maybe_use_extreme("99999999999999.9999", shares),
            exchange,
        )
        + (maybe_use_extreme("9999999999999999.99", price), *holder_ids)
        for trade_id, stock, time, shares, exchange, price, *holder_ids in tables[
            "trade"
        ]
    ]
    return tables


def _edge_case_trades(rng: random.Random, random_time) -> list[tuple]:
    pick = rng.choice
    holder_ids = [None, *range(1, 26)]
    dealer_ids = [2, 15, 17, 18]
    sizes = [-5, 0, 0.0001, 1.5, 10, 10, 100, 100, 333.3333]
    exchanges = [None, None, 1, 1, 2, 3, 4, 5, 6]
    prices = [None, None, 0, 0.01, 25, 1000]
    rows = [
        (
            pick(_STOCKS),
            random_time(),
            pick(sizes),
            pick(exchanges),
            pick(prices),
            pick(holder_ids),
            pick(holder_ids),
        )
        for _ in range(700)
    ]
    rows += [
        (3, random_time(), 10, 1, 25, pick(dealer_ids), pick(dealer_ids))
        for _ in range(150)
    ]
    rows += [
        (4, random_time(), pick([50_000, 50_000.0001]), n % 7, 9, 24, 25)
        for n in range(20)
    ]
    rows += rng.choices(rows, k=40)
    trade_ids = rng.sample(range(2**32, 2**32 + 5000), len(rows))
    return [(trade_id, *row) for trade_id, row in zip(trade_ids, rows)]


def _edge_case_requests(rng: random.Random) -> list[dict]:
    pick = rng.choice
    company_names = _COMPANY_NAMES + _NEW_COMPANY_NAMES * 2
    values_by_field = {
        "first_name": _FIRST_NAMES,
        "last_name": _LAST_NAMES,
        "company_name": company_names,
        "city": ["Osaka", "Lyon", "osaka", None],
        "country": ["Japan", "France"],
        "currency_name": [*_CURRENCY_NAMES, "euro", ""],
        "exchange_name": [*_EXCHANGE_NAMES, None],
        "stock_symbol": ["NEW", "", None],
        "stock_id": [None, *_STOCKS, *range(3, 18)],
        "stock_ex_id": [None, 1, 2, 3, 4, 6],
        "authorized": [None, -1, 5000],
        "price": [None, 0.01, 12.5],
        "factor": [None, 0, 0.333333, 0.5, 0.5, 1, 1.000001, 1.5, 2, 10],
    }
    fields_by_kind = {
        "register_holder": "first_name last_name",
        "remove_holder": "first_name last_name",
        "register_company": "company_name city country",
        "assign_stock": "company_name authorized price currency_name",
        "declare_stock": "company_name authorized price currency_name",
        "list_at_price": "company_name exchange_name stock_symbol price",
        "list_converted": "stock_id stock_ex_id stock_symbol",
        "split": "stock_id factor",
        "reverse_split": "stock_id factor",
    }
    requests = [
        {
            "request_id": request_id,
            "kind": kind,
            "submitted_at": datetime(2024, 5, pick(range(25, 32))),
        }
        | {
            field: pick(values_by_field[field])
            for field in fields_by_kind[kind].split()
        }
        for request_id, kind in zip(
            rng.sample(range(2**33, 2**33 + 9000), 300),
            rng.choices(
                list(fields_by_kind), weights=[2, 1, 1, 2, 2, 4, 4, 5, 3], k=300
            ),
        )
    ]
    return requests + rng.choices(requests, k=30)
