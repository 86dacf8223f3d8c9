"""DuckDB queries for misbooked trades."""

DOUBLE_BOOKED_TRADES = """
SELECT trade_id,
       min(trade_id) OVER (PARTITION BY stock_id, transaction_time, shares, stock_ex_id,
                                        price_total, buyer_id, seller_id) AS kept_trade_id,
       stock_id, shares
FROM trade QUALIFY trade_id > kept_trade_id
"""

REPAIRED_SPLIT_TRADES = """
SELECT trade_id, stock_id, if(seller_id = stock_id, 'seller', 'buyer') AS side, shares,
       if(side = 'buyer', company_id, buyer_id) AS buyer_id,
       if(side = 'seller', company_id, seller_id) AS seller_id
FROM trade JOIN company USING (stock_id)
WHERE stock_ex_id IS NULL AND price_total IS NULL AND stock_id IN (trade.buyer_id, trade.seller_id)
  AND (company_id IN (trade.buyer_id, trade.seller_id)) IS NOT TRUE
"""
