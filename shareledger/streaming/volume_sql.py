"""DuckDB reference query for volume alerts."""

VOLUME_ALERTS = """
SELECT stock_id,
       time_bucket(INTERVAL 15 MINUTE, transaction_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 60 MINUTE AS window_end,
       sum(shares)::DECIMAL(28,4) AS shares, count(*) AS trades, max(shares) AS largest_trade
FROM trade, range(0, 60, 15) steps(back)
WHERE stock_ex_id IS NOT NULL AND shares > 0
GROUP BY 1, 2 HAVING sum(trade.shares) > 50000
"""
