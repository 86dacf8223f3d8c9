"""DuckDB reference query for stale quotes, comparing each posting's time with the next one's."""

STALE_QUOTES = """
WITH posting AS (SELECT DISTINCT stock_id, stock_ex_id, time_start FROM stock_price WHERE price > 0)
SELECT stock_id, stock_ex_id, time_start AS last_posted_at,
       time_start + INTERVAL 7 DAY AS stale_after,
       lead(time_start) OVER (PARTITION BY stock_id, stock_ex_id ORDER BY time_start) AS resumed_at
FROM posting
QUALIFY stale_after < coalesce(
  resumed_at, least(date_trunc('millisecond', max(time_start) OVER ()), TIMESTAMP '2262-01-01'))
"""
