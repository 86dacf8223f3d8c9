"""DuckDB query for the price index, expanding every listing to one row per calendar day."""

EXCHANGE_PRICE_INDEX = """
WITH closes AS (
  SELECT stock_id, stock_ex_id, time_start::DATE AS day, max_by(price, (time_start, price)) AS close
  FROM stock_price
  SEMI JOIN stock_listing USING (stock_id, stock_ex_id) SEMI JOIN stock_exchange USING (stock_ex_id)
  WHERE price > 0 GROUP BY ALL
), issues AS (
  SELECT stock_id, transaction_time::DATE AS day,
         sum(if(seller_id = company_id, shares, 0))
           - sum(if(buyer_id = company_id, shares, 0)) AS issued
  FROM trade JOIN company USING (stock_id) GROUP BY ALL
), weights AS (
  SELECT stock_id, day, sum(issued) OVER (PARTITION BY stock_id ORDER BY day) AS weight FROM issues
), calendar AS (
  SELECT stock_ex_id, unnest(generate_series(
           min(day), (SELECT max(time_start)::DATE FROM stock_price), INTERVAL 1 DAY
         ))::DATE AS index_date
  FROM closes GROUP BY stock_ex_id
), grid AS (
  SELECT stock_ex_id, stock_id, index_date, index_date - 1 AS eve
  FROM calendar JOIN stock_listing USING (stock_ex_id)
), factors AS (
  SELECT g.stock_ex_id, index_date, count(*) AS members,
         sum(today.close::DOUBLE * weight) / sum(earlier.close::DOUBLE * weight) AS factor
  FROM grid g
  ASOF JOIN closes today
    ON today.stock_id = g.stock_id AND today.stock_ex_id = g.stock_ex_id AND index_date >= today.day
  ASOF JOIN closes earlier
    ON earlier.stock_id = g.stock_id AND earlier.stock_ex_id = g.stock_ex_id AND eve >= earlier.day
  ASOF JOIN weights w ON w.stock_id = g.stock_id AND eve >= w.day
  WHERE weight > 0 GROUP BY ALL
)
SELECT stock_ex_id, index_date, coalesce(members, 0) AS members,
       coalesce(factor, 1) AS daily_factor,
       100 * product(coalesce(factor, 1)) OVER (PARTITION BY stock_ex_id ORDER BY index_date)
         AS index_level
FROM calendar LEFT JOIN factors USING (stock_ex_id, index_date)
"""
