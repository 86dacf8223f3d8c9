"""DuckDB reference query for round trips over the complete trade history."""

ROUND_TRIPS = """
WITH sale AS (FROM trade WHERE stock_ex_id IS NOT NULL AND shares > 0 AND buyer_id <> seller_id)
SELECT there.trade_id AS first_trade_id, back.trade_id AS second_trade_id, stock_id, shares,
       there.seller_id, there.buyer_id
FROM sale AS there JOIN sale AS back USING (stock_id, shares)
WHERE back.buyer_id = there.seller_id AND back.seller_id = there.buyer_id
  AND back.transaction_time > there.transaction_time
  AND back.transaction_time <= there.transaction_time + INTERVAL 60 MINUTES
"""
