"""DuckDB SQL query for monthly portfolio performance, revaluing each holding on every change."""

from shareledger.functions.decimals_sql import divide_rounded_sql, to_units_sql

MONTHLY_PORTFOLIO_PERFORMANCE = f"""
WITH rate AS (
  SELECT stock_ex_id, {to_units_sql("exchange_rate", 6)} AS rate
  FROM stock_exchange JOIN currency_conversion ON from_currency_id = currency_id
  WHERE to_currency_id = 1
), quote AS (
  SELECT DISTINCT ON (stock_id, time_start) stock_id, time_start AS time,
         {to_units_sql("price", 2)} * rate AS worth
  FROM stock_price JOIN rate USING (stock_ex_id) WHERE price IS NOT NULL
  ORDER BY stock_ex_id, price DESC
), leg AS (
  SELECT shareholder_id, stock_id, transaction_time AS time, side * {to_units_sql("shares", 4)} AS change,
         side * {to_units_sql("price_total", 2)} * rate AS invested
  FROM trade JOIN company USING (stock_id) LEFT JOIN rate USING (stock_ex_id),
       (VALUES (1), (-1)) sides(side), shareholder
  WHERE shareholder_id = if(side = 1, buyer_id, seller_id) AND shareholder_id <> company_id
    AND buyer_id IS DISTINCT FROM seller_id
), month AS (
  SELECT shareholder_id, stock_id, unnest(generate_series(
    date_trunc('month', min(time))::TIMESTAMP, (SELECT max(transaction_time) FROM trade),
    INTERVAL 1 MONTH)) AS time
  FROM leg GROUP BY 1, 2
), instant AS (
  SELECT shareholder_id, stock_id, time, date_trunc('month', time)::TIMESTAMP AS month_start,
         sum(sum(change)) OVER (PARTITION BY shareholder_id, stock_id ORDER BY time) AS held,
         sum(invested) AS invested, count(change) - count(invested) AS unvalued
  FROM (FROM leg UNION ALL BY NAME FROM month UNION ALL BY NAME
        SELECT shareholder_id, stock_id, q.time FROM month m JOIN quote q USING (stock_id)
        WHERE date_trunc('month', q.time) = m.time)
  GROUP BY 1, 2, 3
), stretch AS (
  SELECT i.*, coalesce(held * worth, 0) AS value, month_start + INTERVAL 1 MONTH AS month_end,
         coalesce(lead(i.time) OVER (PARTITION BY shareholder_id, i.stock_id ORDER BY i.time),
                  month_end) AS until
  FROM instant i ASOF LEFT JOIN quote q ON q.stock_id = i.stock_id AND q.time <= i.time
), summed AS (
  SELECT shareholder_id, month_start::DATE AS month_start,
         {divide_rounded_sql("sum(if(until = month_end, value, 0))", str(10**10), 2)}::DECIMAL(38,2)
           AS closing_value,
         sum(abs(value) / 1e12 * (epoch_us(until) - epoch_us(time))
             / (epoch_us(month_end) - epoch_us(month_start))) AS average_exposure,
         {divide_rounded_sql("coalesce(sum(invested), 0)", str(10**6), 2)}::DECIMAL(38,2) AS net_invested,
         sum(unvalued)::BIGINT AS unvalued_trades
  FROM stretch GROUP BY 1, 2
)
SELECT *, closing_value - net_invested
          - lag(closing_value, 1, 0) OVER (PARTITION BY shareholder_id ORDER BY month_start)
          AS profit
FROM summed
"""
