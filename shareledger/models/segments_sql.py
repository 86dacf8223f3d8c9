"""DuckDB query for the features used to cluster shareholders."""

BUYER_FEATURES = """
SELECT shareholder_id, count(*) AS purchases, count(DISTINCT stock_id) AS stocks,
       avg(shares)::DOUBLE AS mean_shares
FROM trade JOIN shareholder ON shareholder_id = buyer_id
WHERE stock_ex_id IS NOT NULL AND shares > 0 GROUP BY shareholder_id
"""
