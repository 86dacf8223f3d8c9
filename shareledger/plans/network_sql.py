"""DuckDB SQL query for circular trade detection."""

CIRCULAR_TRADES = """
WITH sale AS (FROM trade WHERE stock_ex_id IS NOT NULL AND shares > 0 AND buyer_id <> seller_id)
SELECT a.trade_id AS first_trade_id, b.trade_id AS second_trade_id, c.trade_id AS third_trade_id,
       a.stock_id, a.shares, a.seller_id AS origin_id
FROM sale AS a
JOIN sale AS b ON b.stock_id = a.stock_id AND b.shares = a.shares AND b.seller_id = a.buyer_id
JOIN sale AS c ON c.stock_id = a.stock_id AND c.shares = a.shares AND c.seller_id = b.buyer_id
WHERE c.buyer_id = a.seller_id
  AND a.transaction_time < b.transaction_time AND b.transaction_time < c.transaction_time
  AND c.transaction_time <= a.transaction_time + INTERVAL 24 HOURS
"""
