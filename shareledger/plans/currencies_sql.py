"""Quoted exchange rate CTE shared by the DuckDB queries."""

QUOTED_RATE = """quoted_rate AS (
  SELECT stock_ex_id, exchange_rate
  FROM stock_exchange JOIN currency_conversion ON from_currency_id = currency_id
  WHERE to_currency_id = 1
)"""
