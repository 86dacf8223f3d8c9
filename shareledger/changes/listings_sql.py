"""DuckDB queries for listing request outcomes."""

from shareledger.changes.requests_sql import REQUEST


def _build_outcomes_sql(proposals: str, status: str, time_start: str) -> str:
    return f"""
WITH {REQUEST}, proposal AS ({proposals}), decided AS (
  SELECT proposal.*,
         if(listed.stock_id IS NOT NULL
            OR request_id > min(request_id) FILTER (fault IS NULL) OVER (
              PARTITION BY proposal.stock_id, proposal.stock_ex_id), 'duplicate', NULL) AS repeated,
         {status} AS status
  FROM proposal LEFT JOIN stock_listing AS listed USING (stock_id, stock_ex_id)
), applied AS (
  SELECT request_id, stock_id, stock_ex_id, stock_symbol, price::DECIMAL(18,2) AS price,
         TIMESTAMP '{time_start}' AS time_start
  FROM decided WHERE status = 'applied'
)
SELECT request_id, status, applied.* EXCLUDE (request_id)
FROM decided LEFT JOIN applied USING (request_id)
"""


def _build_converted_listings_sql(rate: str, limit: str) -> str:
    proposals = f"""
  SELECT request_id, stock_id, stock_ex_id, stock_symbol,
         round(starting_price::DECIMAL(38,2) * {rate}, 2) AS price,
         CASE WHEN company_id IS NULL THEN 'not_found'
              WHEN abs(starting_price) >= {limit} THEN 'overflow'
              WHEN exchange_rate IS NULL THEN 'not_found'
              WHEN abs({rate}) >= {limit} THEN 'overflow' END AS fault
  FROM request LEFT JOIN company USING (stock_id) LEFT JOIN stock_exchange USING (stock_ex_id)
  LEFT JOIN currency_conversion
    ON from_currency_id = company.currency_id AND to_currency_id = stock_exchange.currency_id
  WHERE kind = 'list_converted'
"""
    return _build_outcomes_sql(
        proposals, "coalesce(repeated, fault, 'applied')", "2024-06-01 12:34:56"
    )


_PROPOSALS_BY_NAME = """
  SELECT request_id, stock_symbol, price, min(company.stock_id) AS stock_id,
         min(venue.stock_ex_id) AS stock_ex_id,
         CASE WHEN count(*) > 1 THEN 'ambiguous'
              WHEN count(company.stock_id) * count(venue.stock_ex_id) = 0 THEN 'not_found'
         END AS fault
  FROM request LEFT JOIN company ON company.name = company_name
  LEFT JOIN stock_exchange AS venue ON venue.name = exchange_name
  WHERE kind = 'list_at_price' GROUP BY ALL
"""

LISTINGS_AT_PRICE = _build_outcomes_sql(
    _PROPOSALS_BY_NAME, "coalesce(fault, repeated, 'applied')", "2024-06-01"
)

CONVERTED_LISTINGS = _build_converted_listings_sql("exchange_rate", "NULL")

CONVERTED_LISTINGS_AS_WRITTEN = _build_converted_listings_sql(
    "round(exchange_rate, 2)", "10000"
)
