"""DuckDB queries for positions and stock statistics, plus CTEs shared with other queries."""

# Unlike the Spark plan, this aggregates purchases and sales separately and then joins them.
WITH_POSITIONS = """
WITH RECURSIVE issuer AS (
  SELECT stock_id, company_id AS issuer_id, name AS company_name
  FROM company WHERE stock_id IS NOT NULL
), bought AS (
  SELECT buyer_id AS shareholder_id, stock_id, sum(shares) AS bought
  FROM trade WHERE buyer_id IS NOT NULL GROUP BY ALL
), sold AS (
  SELECT seller_id AS shareholder_id, stock_id, sum(shares) AS sold
  FROM trade WHERE seller_id IS NOT NULL GROUP BY ALL
), balance AS (
  SELECT shareholder_id, stock_id, sold,
         (coalesce(bought, 0) - coalesce(sold, 0))::DECIMAL(28,4) AS shares
  FROM bought FULL JOIN sold USING (shareholder_id, stock_id)
), holding AS (
  SELECT shareholder_id, stock_id, issuer_id, shares
  FROM balance JOIN issuer USING (stock_id)
  WHERE shareholder_id <> issuer_id AND shares <> 0
), issued AS (
  SELECT stock_id, -shares AS outstanding
  FROM balance JOIN issuer USING (stock_id)
  WHERE shareholder_id = issuer_id AND sold IS NOT NULL
), positions AS (
  SELECT shareholder_id, type, stock_id, if(shareholder_id = issuer_id, NULL, shares) AS shares
  FROM balance JOIN shareholder USING (shareholder_id) JOIN issuer USING (stock_id)
  WHERE balance.shares <> 0
), stats AS (
  SELECT stock_id, authorized AS current_authorized,
         sum(outstanding)::DECIMAL(28,4) AS total_outstanding
  FROM issuer JOIN shares_authorized USING (stock_id) LEFT JOIN issued USING (stock_id)
  WHERE time_end IS NULL GROUP BY ALL
)"""

CURRENT_POSITIONS = (
    f"{WITH_POSITIONS} SELECT * FROM positions ORDER BY shareholder_id, stock_id"
)

STOCK_STATS = f"{WITH_POSITIONS} SELECT * FROM stats ORDER BY stock_id"

POSITIONS_WITH_STOCK_STATS = (
    f"{WITH_POSITIONS} SELECT * FROM positions JOIN stats USING (stock_id)"
)
