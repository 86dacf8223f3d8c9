"""A reference ledger that applies requests sequentially, used to verify the batch jobs."""

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from shareledger.sources.schemas import SCHEMAS


def _round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


class SequentialLedger:
    """Stores tables as lists of dicts. Each request kind has a handler that returns its status."""

    def __init__(self, tables: dict[str, list[dict]], as_of: datetime):
        self.tables, self.as_of = tables, as_of
        self.midnight = as_of.replace(hour=0, minute=0, second=0)
        self.split_results = {}
        self.last_holder = self._highest(
            "shareholder_id", "direct_holder_id", "company_id", "buyer_id", "seller_id"
        )
        self.last_stock, self.last_trade = self._highest("stock_id"), self._highest(
            "trade_id"
        )

    def requests(self, *kinds: str) -> list[dict]:
        requests_by_id = {
            row["request_id"]: row for row in self.tables["ledger_request"]
        }
        return [
            {name: None if value == "" else value for name, value in row.items()}
            for _, row in sorted(requests_by_id.items())
            if not kinds or row["kind"] in kinds
        ]

    def apply(self, *kinds: str) -> dict[int, str]:
        return {
            r["request_id"]: getattr(self, r["kind"])(r) for r in self.requests(*kinds)
        }

    def rows(self, table: str) -> list[tuple]:
        return [
            tuple(row[name] for name in SCHEMAS[table].names)
            for row in self.tables[table]
        ]

    def find(self, table: str, **wanted) -> list[dict]:
        if None in wanted.values():
            return []
        return [row for row in self.tables[table] if wanted.items() <= row.items()]

    def _add(self, table: str, **values) -> None:
        self.tables[table].append(dict.fromkeys(SCHEMAS[table].names) | values)

    def _highest(self, *columns: str) -> int:
        tables = [
            rows for name, rows in self.tables.items() if name != "ledger_request"
        ]
        ids = {row.get(column) for rows in tables for row in rows for column in columns}
        return max(ids - {None}, default=0)

    def _new_holder(self, holder_type: str) -> int:
        self.last_holder += 1
        self._add("shareholder", shareholder_id=self.last_holder, type=holder_type)
        return self.last_holder

    def register_holder(self, request: dict) -> str:
        name = {field: request[field] for field in ("first_name", "last_name")}
        self._add(
            "direct_holder", direct_holder_id=self._new_holder("Direct_Holder"), **name
        )
        return "applied"

    def remove_holder(self, request: dict) -> str:
        name = {field: request[field] for field in ("first_name", "last_name")}
        for holder in self.find("direct_holder", **name):
            self.tables["direct_holder"].remove(holder)
        return "applied"

    def register_company(self, request: dict) -> str:
        places = self.find("place", city=request["city"], country=request["country"])
        if len(places) > 1:
            return "ambiguous"
        place_id = places[0]["place_id"] if places else None
        holder_id = self._new_holder("Company")
        self._add(
            "company",
            company_id=holder_id,
            name=request["company_name"],
            place_id=place_id,
        )
        return "applied"

    def assign_stock(self, request: dict) -> str:
        companies = self.find("company", name=request["company_name"])
        currencies = self.find("currency", name=request["currency_name"])
        if not companies:
            return "not_found"
        if len(companies) > 1 or len(currencies) > 1:
            return "ambiguous"
        self.last_stock += 1
        companies[0].update(
            stock_id=self.last_stock,
            starting_price=request["price"],
            currency_id=currencies[0]["currency_id"] if currencies else None,
        )
        self._add(
            "shares_authorized",
            stock_id=self.last_stock,
            time_start=(
                self.midnight if request["kind"] == "assign_stock" else self.as_of
            ),
            authorized=request["authorized"],
        )
        return "applied"

    def declare_stock(self, request: dict) -> str:
        companies = self.find("company", name=request["company_name"])
        if len(companies) == 1 and companies[0]["stock_id"] is not None:
            return "skipped"
        return self.assign_stock(request)

    def list_at_price(self, request: dict) -> str:
        companies = self.find("company", name=request["company_name"])
        exchanges = self.find("stock_exchange", name=request["exchange_name"])
        if len(companies) > 1 or len(exchanges) > 1:
            return "ambiguous"
        if not companies or not exchanges or companies[0]["stock_id"] is None:
            return "not_found"
        listing_key = {
            "stock_id": companies[0]["stock_id"],
            "stock_ex_id": exchanges[0]["stock_ex_id"],
        }
        if self.find("stock_listing", **listing_key):
            return "duplicate"
        self._add("stock_listing", stock_symbol=request["stock_symbol"], **listing_key)
        self._add(
            "stock_price",
            price=request["price"],
            time_start=self.midnight,
            **listing_key
        )
        return "applied"

    def list_converted(self, request: dict) -> str:
        listing_key = {field: request[field] for field in ("stock_id", "stock_ex_id")}
        if self.find("stock_listing", **listing_key):
            return "duplicate"
        for company in self.find("company", stock_id=listing_key["stock_id"]):
            for exchange in self.find(
                "stock_exchange", stock_ex_id=listing_key["stock_ex_id"]
            ):
                for conversion in self.find(
                    "currency_conversion",
                    from_currency_id=company["currency_id"],
                    to_currency_id=exchange["currency_id"],
                ):
                    price = company["starting_price"]
                    price = price and _round_half_up(
                        price * conversion["exchange_rate"], 2
                    )
                    self._add(
                        "stock_listing",
                        stock_symbol=request["stock_symbol"],
                        **listing_key
                    )
                    self._add(
                        "stock_price", price=price, time_start=self.as_of, **listing_key
                    )
                    return "applied"
        return "not_found"

    def split(self, request: dict) -> str:
        stock_id = request["stock_id"]
        factor = request["factor"]
        is_forward = request["kind"] == "split"
        companies = self.find("company", stock_id=stock_id)
        versions = self.find("shares_authorized", stock_id=stock_id)
        authorized = [
            version["authorized"] for version in versions if version["time_end"] is None
        ]
        if not companies or not authorized:
            return "not_found"
        if len(set(authorized)) > 1:
            return "ambiguous"
        if factor is None or not (factor > 1 if is_forward else 0 < factor < 1):
            return "bad_factor"
        issuer_id = companies[0]["company_id"]

        def get_outstanding() -> Decimal | None:
            issuer_sales = self.find("trade", stock_id=stock_id, seller_id=issuer_id)
            return (
                -self._positions(stock_id)[issuer_id] * len(authorized)
                if issuer_sales
                else None
            )

        if is_forward and (
            None in (get_outstanding(), authorized[0])
            or get_outstanding() * factor > authorized[0]
        ):
            return "no_headroom"
        trade_sizes = {
            holder_id: _round_half_up(position * abs(factor - 1), 4)
            for holder_id, position in self._positions(stock_id).items()
            if position
            and holder_id != issuer_id
            and self.find("shareholder", shareholder_id=holder_id)
        }
        if any(abs(shares) >= 10**14 for shares in trade_sizes.values()):
            return "overflow"
        for holder_id, shares in sorted(trade_sizes.items()):
            self.last_trade += 1
            self._add(
                "trade",
                trade_id=self.last_trade,
                stock_id=stock_id,
                transaction_time=self.as_of,
                shares=shares,
                buyer_id=holder_id if is_forward else issuer_id,
                seller_id=issuer_id if is_forward else holder_id,
            )
        self.split_results[request["request_id"]] = (
            len(trade_sizes),
            get_outstanding(),
        )
        return "applied"

    reverse_split = split

    def _positions(self, stock_id: int) -> dict[int | None, Decimal]:
        positions = defaultdict(Decimal)
        for trade in self.find("trade", stock_id=stock_id):
            positions[trade["buyer_id"]] += trade["shares"]
            positions[trade["seller_id"]] -= trade["shares"]
        return positions
