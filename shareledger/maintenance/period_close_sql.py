"""DuckDB query for the live trades after the 2023 period close."""

LIVE_TRADES_AFTER_CLOSE = """
WITH archived AS (FROM trade WHERE transaction_time < TIMESTAMP '2024-01-01'), carried AS (
  SELECT stock_id, holder, sum(change) AS position
  FROM (SELECT stock_id, buyer_id AS holder, shares AS change FROM archived
        UNION ALL SELECT stock_id, seller_id, -shares FROM archived)
  WHERE holder IS NOT NULL GROUP BY ALL HAVING position <> 0
)
FROM trade WHERE transaction_time >= TIMESTAMP '2024-01-01'
UNION ALL
SELECT (SELECT max(trade_id) FROM trade) + row_number() OVER (ORDER BY stock_id, holder), stock_id,
       TIMESTAMP '2024-01-01', abs(position)::DECIMAL(18,4), NULL, NULL,
       if(position > 0, holder, NULL), if(position < 0, holder, NULL)
FROM carried
"""
