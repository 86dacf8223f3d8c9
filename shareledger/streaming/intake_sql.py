"""DuckDB reference query for each trade's validation status at ingestion."""

TRADE_STATUSES = """
SELECT trade_id, stock_id, shares, CASE
  WHEN company_id IS NULL THEN 'unknown_stock'
  WHEN stock_ex_id IS NOT NULL AND stock_ex_id NOT IN (SELECT stock_ex_id FROM stock_exchange)
    THEN 'unknown_exchange'
  WHEN stock_ex_id IS NOT NULL AND listed IS NULL THEN 'not_listed'
  WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT shareholder_id FROM shareholder)
    OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT shareholder_id FROM shareholder)
    THEN 'unknown_holder'
  ELSE 'accepted' END AS status
FROM trade LEFT JOIN company USING (stock_id)
LEFT JOIN (SELECT *, true AS listed FROM stock_listing) USING (stock_id, stock_ex_id)
"""
