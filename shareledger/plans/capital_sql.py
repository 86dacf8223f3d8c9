"""DuckDB queries for the share capital reports."""

from shareledger.plans.accounts_sql import WITH_STATEMENT_LINES

_CALENDAR = """calendar AS (
  SELECT stock_id, company_id, month::DATE AS month_start, month + INTERVAL 1 MONTH AS next_month
  FROM (SELECT stock_id, company_id, unnest(generate_series(
          date_trunc('month', min(transaction_time)),
          (SELECT max(transaction_time) FROM trade), INTERVAL 1 MONTH)) AS month
        FROM trade JOIN company USING (stock_id) GROUP BY stock_id, company_id)
)"""

MONTHLY_OUTSTANDING = f"""
WITH {_CALENDAR}, flow AS (
  SELECT stock_id, month_start, next_month, transaction_time >= month_start AS in_month,
         if(seller_id = company_id, shares, 0) AS sold,
         if(buyer_id = company_id, shares, 0) AS bought
  FROM calendar JOIN trade USING (stock_id) WHERE transaction_time < next_month
)
SELECT stock_id, month_start, sum(if(in_month, sold, 0))::DECIMAL(28,4) AS issued,
       sum(if(in_month, bought, 0))::DECIMAL(28,4) AS bought_back,
       (sum(sold) - sum(bought))::DECIMAL(28,4) AS outstanding,
       (SELECT authorized FROM shares_authorized AS version
        WHERE version.stock_id = flow.stock_id AND time_start < next_month
          AND (time_end IS NULL OR time_end >= next_month)
        ORDER BY time_start DESC LIMIT 1) AS authorized
FROM flow GROUP BY stock_id, month_start, next_month
"""

AUTHORIZATION_BREACHES = f"""{WITH_STATEMENT_LINES}, issue AS (
  SELECT trade_id, line.stock_id, line.transaction_time, -balance AS outstanding_after,
         (SELECT authorized FROM shares_authorized AS version
          WHERE version.stock_id = line.stock_id AND time_start <= line.transaction_time
            AND (time_end IS NULL OR time_end > line.transaction_time)
          ORDER BY time_start DESC LIMIT 1) AS authorized
  FROM line JOIN company USING (stock_id) JOIN trade USING (trade_id)
  WHERE shareholder_id = company_id AND seller_id = company_id AND shares > 0
    AND buyer_id IS DISTINCT FROM company_id
)
SELECT * FROM issue WHERE authorized IS NULL OR outstanding_after > authorized
"""

SHAREHOLDER_BASE_CHANGES = f"""{WITH_STATEMENT_LINES}, {_CALENDAR}, standing AS (
  SELECT calendar.stock_id, month_start, shareholder_id, sum(share_change) > 0 AS owns,
         sum(if(transaction_time < month_start, share_change, 0)) > 0 AS owned
  FROM calendar LEFT JOIN change ON change.stock_id = calendar.stock_id
    AND transaction_time < next_month AND shareholder_id <> company_id
  GROUP BY calendar.stock_id, month_start, shareholder_id
)
SELECT stock_id, month_start, count(*) FILTER (owns) AS owners,
       count(*) FILTER (owns AND NOT owned) AS joined,
       count(*) FILTER (owned AND NOT owns) AS departed
FROM standing GROUP BY ALL
"""
