"""DuckDB queries for the id sequences."""

HIGHEST_HOLDER_ID = """coalesce(greatest(
  (SELECT max(shareholder_id) FROM shareholder), (SELECT max(direct_holder_id) FROM direct_holder),
  (SELECT max(company_id) FROM company), (SELECT max(greatest(buyer_id, seller_id)) FROM trade)
), 0)"""

HIGHEST_STOCK_ID = """coalesce(greatest(
  (SELECT max(stock_id) FROM company), (SELECT max(stock_id) FROM shares_authorized),
  (SELECT max(stock_id) FROM stock_listing), (SELECT max(stock_id) FROM stock_price),
  (SELECT max(stock_id) FROM trade)
), 0)"""

HIGHEST_TRADE_ID = "(SELECT coalesce(max(trade_id), 0) FROM trade)"

KEY_HIGH_WATER_MARKS = f"""
SELECT 'shareholder_id' AS key_name, max(shareholder_id) AS max_id,
       {HIGHEST_HOLDER_ID} + 1 AS next_id
FROM shareholder
UNION ALL SELECT 'stock_id', max(stock_id), {HIGHEST_STOCK_ID} + 1 FROM stock_listing
UNION ALL SELECT 'trade_id', max(trade_id), {HIGHEST_TRADE_ID} + 1 FROM trade
"""

RENUMBERED_TRADES = f"""
SELECT trade_id,
       {HIGHEST_TRADE_ID} + row_number() OVER (ORDER BY transaction_time, trade_id) AS new_trade_id
FROM trade
"""
