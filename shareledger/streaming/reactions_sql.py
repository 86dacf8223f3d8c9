"""DuckDB reference query for the prices posted after block trades."""

BLOCK_PRICE_REACTIONS = """
SELECT DISTINCT trade_id, time_start AS posted_at, price AS posted_price, stock_id, stock_ex_id,
       transaction_time, shares,
       if(price_total > 0, price::DOUBLE * shares / price_total, NULL) AS price_ratio
FROM trade JOIN stock_price USING (stock_id, stock_ex_id)
WHERE shares > 50000 AND price > 0
  AND time_start > transaction_time AND time_start <= transaction_time + INTERVAL 24 HOUR
"""
