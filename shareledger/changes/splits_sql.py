"""DuckDB queries for the trades booked by stock splits."""

from shareledger.changes.ids_sql import HIGHEST_TRADE_ID
from shareledger.changes.requests_sql import REQUEST
from shareledger.plans.positions_sql import WITH_POSITIONS


def _build_split_trades_cte(kind: str, predicate: str, buyer: str, seller: str) -> str:
    return f"""{WITH_POSITIONS}, {REQUEST}, accepted AS (
  SELECT DISTINCT ON (stock_id) stock_id, request_id, factor
  FROM request JOIN (FROM stats QUALIFY count(*) OVER (PARTITION BY stock_id) = 1) USING (stock_id)
  WHERE kind = '{kind}' AND {predicate} AND NOT EXISTS (
    FROM positions WHERE positions.stock_id = request.stock_id
      AND abs(round(shares * (factor - 1), 4)) >= 100000000000000)
  ORDER BY request_id
), booked AS (
  SELECT {HIGHEST_TRADE_ID} + row_number() OVER (ORDER BY stock_id, shareholder_id) AS trade_id,
         request_id, stock_id, TIMESTAMP '2024-06-01 12:34:56' AS transaction_time,
         round(shares * abs(factor - 1), 4)::DECIMAL(18,4) AS shares,
         {buyer} AS buyer_id, {seller} AS seller_id
  FROM accepted JOIN holding USING (stock_id) SEMI JOIN shareholder USING (shareholder_id)
)"""


_HEADROOM_AFTER_SPLIT = (
    "factor > 1 AND total_outstanding * factor <= current_authorized"
)
_HEADROOM_BEFORE_SPLIT = (
    "factor > 1 AND round(total_outstanding) < round(current_authorized)"
)
_VALID_REVERSE_FACTOR = "factor > 0 AND factor < 1"
_SELECT_BOOKED = " SELECT * FROM booked"

SPLIT_TRADES = (
    _build_split_trades_cte(
        "split", _HEADROOM_AFTER_SPLIT, "shareholder_id", "issuer_id"
    )
    + _SELECT_BOOKED
)

SPLIT_TRADES_AS_WRITTEN = (
    _build_split_trades_cte(
        "split", _HEADROOM_BEFORE_SPLIT, "shareholder_id", "stock_id"
    )
    + _SELECT_BOOKED
)

REVERSE_SPLIT_TRADES = (
    _build_split_trades_cte(
        "reverse_split", _VALID_REVERSE_FACTOR, "issuer_id", "shareholder_id"
    )
    + _SELECT_BOOKED
)

REVERSE_SPLIT_TRADES_AS_WRITTEN = (
    _build_split_trades_cte(
        "reverse_split", _VALID_REVERSE_FACTOR, "stock_id", "shareholder_id"
    )
    + _SELECT_BOOKED
)

STOCK_STATS_AFTER_SPLITS = f"""{_build_split_trades_cte("split", _HEADROOM_AFTER_SPLIT, "shareholder_id", "issuer_id")}
SELECT stock_id, authorized AS current_authorized,
       sum(outstanding + coalesce(added, 0))::DECIMAL(28,4) AS total_outstanding
FROM issuer JOIN shares_authorized USING (stock_id) LEFT JOIN issued USING (stock_id)
LEFT JOIN (SELECT stock_id, sum(shares) AS added FROM booked GROUP BY stock_id) USING (stock_id)
WHERE time_end IS NULL GROUP BY ALL
"""
