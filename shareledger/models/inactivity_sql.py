"""DuckDB query for the past trade count and inactivity label reported with each risk score."""

PAST_AND_LATER_ACTIVITY = """
SELECT direct_holder_id, count(*) FILTER (transaction_time < '2024-03-01') AS past_trades,
       count(*) FILTER (transaction_time::DATE BETWEEN '2024-03-01' AND '2024-05-31') = 0
         AS went_inactive
FROM (SELECT *, unnest(list_distinct([buyer_id, seller_id])) AS direct_holder_id FROM trade)
JOIN direct_holder USING (direct_holder_id)
WHERE stock_ex_id IS NOT NULL GROUP BY direct_holder_id HAVING past_trades > 0
"""
