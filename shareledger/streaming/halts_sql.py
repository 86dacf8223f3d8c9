"""DuckDB reference query for trading halts, processing each listing's postings sequentially."""

TRADING_HALTS = """
WITH RECURSIVE posting AS MATERIALIZED (
  SELECT stock_id, stock_ex_id, time_start, max(price) AS price,
         row_number() OVER (PARTITION BY stock_id, stock_ex_id ORDER BY time_start) AS turn
  FROM stock_price WHERE price > 0 GROUP BY 1, 2, 3
), walk AS (
  SELECT stock_id, stock_ex_id, turn, price AS reference, price AS compared_with,
         NULL::TIMESTAMP AS halt_start, 'plain' AS effect
  FROM posting WHERE turn = 1
  UNION ALL
  SELECT stock_id, stock_ex_id, turn, if(effect = 'ignored', reference, price), reference,
         if(effect = 'halts', time_start, halt_start), effect
  FROM (
    SELECT p.*, reference, halt_start,
           CASE WHEN time_start < halt_start + INTERVAL 24 HOUR THEN 'ignored'
                WHEN abs(price - reference)::DECIMAL(30,2) * 10 >= reference THEN 'halts'
                ELSE 'plain' END AS effect
    FROM walk w JOIN posting p
      ON (p.stock_id, p.stock_ex_id, p.turn) = (w.stock_id, w.stock_ex_id, w.turn + 1))
)
SELECT stock_id, stock_ex_id, halt_start, halt_start + INTERVAL 24 HOUR AS halt_end,
       max(compared_with) FILTER (effect = 'halts') AS reference_price,
       max(reference) AS trigger_price, count(*) - 1 AS ignored_postings
FROM walk WHERE effect <> 'plain' GROUP BY ALL
"""
