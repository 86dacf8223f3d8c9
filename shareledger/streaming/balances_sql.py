"""DuckDB query for the authorized share headroom after all trades have been processed."""

AUTHORIZED_HEADROOM = """
WITH flow AS (
  SELECT stock_id, sum(if(seller_id = company_id, shares, 0))::DECIMAL(28,4) AS issued,
         sum(if(buyer_id = company_id, shares, 0))::DECIMAL(28,4) AS bought_back
  FROM trade JOIN company USING (stock_id) WHERE company_id IN (buyer_id, seller_id) GROUP BY ALL
), newest AS (
  SELECT DISTINCT ON (stock_id) stock_id, authorized
  FROM shares_authorized WHERE time_end IS NULL ORDER BY time_start DESC
)
SELECT *, (authorized + bought_back - issued)::DECIMAL(28,4) AS headroom
FROM flow LEFT JOIN newest USING (stock_id)
"""
