"""DuckDB reference queries for the latest prices and daily volume leaders over the full input."""

LATEST_PRICES = """
SELECT DISTINCT ON (stock_id, stock_ex_id) * FROM stock_price WHERE price IS NOT NULL
ORDER BY time_start DESC, time_end DESC NULLS FIRST, price DESC
"""

DAILY_VOLUME_LEADERS = """
SELECT * FROM (
  SELECT stock_ex_id, transaction_time::DATE AS trade_date, stock_id,
         sum(shares)::DECIMAL(28,4) AS shares, count(*) AS trades
  FROM trade WHERE stock_ex_id IS NOT NULL GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY stock_ex_id, trade_date ORDER BY shares DESC) = 1
"""
