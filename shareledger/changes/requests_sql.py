"""CTE of deduplicated requests, shared by the DuckDB queries."""

REQUEST = """request AS (
  SELECT DISTINCT request_id, kind, stock_id, stock_ex_id, authorized, price, factor,
         nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
         nullif(company_name, '') AS company_name, nullif(city, '') AS city,
         nullif(country, '') AS country, nullif(currency_name, '') AS currency_name,
         nullif(exchange_name, '') AS exchange_name, nullif(stock_symbol, '') AS stock_symbol
  FROM ledger_request
)"""
