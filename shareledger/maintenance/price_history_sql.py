"""DuckDB query for the merged price history."""

from shareledger.functions.decimals_sql import divide_rounded_sql, to_units_sql

MERGED_PRICE_HISTORY = f"""
WITH latest AS (
  SELECT DISTINCT ON (stock_id, stock_ex_id) stock_id, stock_ex_id, transaction_time,
         {divide_rounded_sql(f"10000 * {to_units_sql('price_total', 2)}", to_units_sql("shares", 4), 2)} AS new_price
  FROM trade SEMI JOIN stock_listing USING (stock_id, stock_ex_id)
  WHERE shares > 0 AND price_total > 0 ORDER BY transaction_time DESC, trade_id DESC
), fresh AS (
  FROM latest WHERE new_price < 10000000000000000 AND NOT EXISTS (
    FROM stock_price AS posted WHERE posted.stock_id = latest.stock_id
      AND posted.stock_ex_id = latest.stock_ex_id AND time_start >= transaction_time)
)
SELECT stock_id, stock_ex_id, price, time_start, coalesce(time_end, transaction_time) AS time_end
FROM stock_price LEFT JOIN fresh USING (stock_id, stock_ex_id)
UNION
SELECT stock_id, stock_ex_id, new_price::DECIMAL(18,2), transaction_time, NULL FROM fresh
"""
