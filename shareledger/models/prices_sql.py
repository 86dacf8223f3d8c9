"""DuckDB query that selects the trades for price estimation."""

TRADES_TO_ESTIMATE = """
SELECT trade_id, price_total FROM trade
WHERE stock_ex_id IS NOT NULL AND shares > 0
  AND (price_total IS NULL OR price_total > 0 AND day(transaction_time) = 15)
"""
