"""DuckDB reference query for trading sessions over the full input."""

TRADING_SESSIONS = """
WITH activity AS (
  SELECT *, transaction_time > lag(transaction_time) OVER (
    PARTITION BY shareholder_id ORDER BY transaction_time) + INTERVAL 30 MINUTES AS after_pause
  FROM (SELECT *, unnest(list_distinct([buyer_id, seller_id])) AS shareholder_id
        FROM trade WHERE stock_ex_id IS NOT NULL)
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (
    PARTITION BY shareholder_id ORDER BY transaction_time) AS session
  FROM activity
)
SELECT shareholder_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS trades, sum(shares)::DECIMAL(28,4) AS shares
FROM numbered GROUP BY shareholder_id, session
"""
