"""DuckDB query for the previous and actual volumes reported with each forecast."""

KNOWN_VOLUMES = """
SELECT stock_id, sum(if(month = '2024-04-01', shares, 0))::DECIMAL(28,4) AS previous_volume,
       sum(if(month = '2024-05-01', shares, 0))::DECIMAL(28,4) AS actual_volume
FROM (SELECT *, date_trunc('month', transaction_time) AS month FROM trade)
WHERE stock_ex_id IS NOT NULL AND shares > 0 GROUP BY stock_id HAVING min(month) < '2024-05-01'
"""
