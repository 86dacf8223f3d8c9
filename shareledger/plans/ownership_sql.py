"""DuckDB SQL queries for the ownership reports."""

from shareledger.functions.decimals_sql import percent
from shareledger.plans.positions_sql import WITH_POSITIONS

_STAKE = f"""shares, {percent("shares", "total_outstanding")} AS pct_outstanding,
       {percent("shares", "current_authorized")} AS pct_authorized"""

AUTHORIZED_UTILIZATION = f"""{WITH_POSITIONS}
SELECT company_name, current_authorized, total_outstanding,
       {percent("total_outstanding", "current_authorized")} AS pct_issued
FROM stats JOIN issuer USING (stock_id)
"""

DIRECT_HOLDER_OWNERSHIP = f"""{WITH_POSITIONS}
SELECT first_name, last_name, company_name, {_STAKE}
FROM positions JOIN stats USING (stock_id) JOIN issuer USING (stock_id)
JOIN direct_holder ON direct_holder_id = shareholder_id
ORDER BY last_name, first_name, company_name
"""

COMPANY_CROSS_HOLDINGS = f"""{WITH_POSITIONS}
SELECT name AS holder_name, company_name, {_STAKE}
FROM positions JOIN stats USING (stock_id) JOIN issuer USING (stock_id)
JOIN company ON company_id = shareholder_id
WHERE type = 'Company' AND name <> company_name
ORDER BY holder_name, company_name
"""

SHARE_REGISTER_AS_OF = f"""
WITH leg AS (
  SELECT stock_id, unnest([buyer_id, seller_id]) AS shareholder_id,
         unnest([shares, -shares]) AS change, unnest([false, true]) AS sells
  FROM trade WHERE transaction_time < TIMESTAMP '2024-01-01'
), balance AS (
  SELECT stock_id, shareholder_id, shareholder_id = company_id AS is_issuer,
         sum(change)::DECIMAL(28,4) AS shares, bool_or(sells) AS has_sold
  FROM leg JOIN company USING (stock_id) GROUP BY ALL
)
SELECT held.stock_id, held.shareholder_id, type, held.shares,
       {percent("held.shares", "-own.shares")} AS pct_outstanding
FROM balance AS held JOIN shareholder USING (shareholder_id)
LEFT JOIN balance AS own ON own.stock_id = held.stock_id AND own.is_issuer AND own.has_sold
WHERE NOT held.is_issuer AND held.shares <> 0
"""

TOP_HOLDERS_PER_STOCK = f"""{WITH_POSITIONS}
SELECT holding.stock_id, shareholder_id,
       (rank() OVER (PARTITION BY holding.stock_id ORDER BY shares DESC))::INT AS holder_rank, type,
       if(type = 'Company', name, coalesce(first_name || ' ' || last_name, first_name, last_name))
         AS holder_name,
       shares
FROM holding JOIN shareholder USING (shareholder_id)
LEFT JOIN company ON company_id = shareholder_id
LEFT JOIN direct_holder ON direct_holder_id = shareholder_id
WHERE shares > 0 QUALIFY holder_rank <= 10
"""

OWNERSHIP_CONCENTRATION = f"""{WITH_POSITIONS}, ranked AS (
  SELECT stock_id, shares, sum(shares) OVER (PARTITION BY stock_id) AS held,
         sum(shares) OVER (PARTITION BY stock_id ORDER BY shares DESC, shareholder_id) AS through
  FROM holding WHERE shares > 0
)
SELECT stock_id, count(*) AS owners, held::DECIMAL(28,4) AS held_shares,
       max(shares / held) AS top_stake, sum((shares / held) ** 2) AS herfindahl,
       1 + count(*) FILTER (2 * through <= held) AS owners_for_majority
FROM ranked GROUP BY stock_id, held
"""

CROSS_BORDER_HOLDINGS = f"""{WITH_POSITIONS}, seat AS (
  SELECT company_id, country FROM company LEFT JOIN place USING (place_id)
)
SELECT here.country AS holder_country, there.country AS issuer_country, count(*) AS holdings,
       count(DISTINCT shareholder_id) AS holders, count(DISTINCT issuer_id) AS issuers,
       sum(shares)::DECIMAL(28,4) AS shares
FROM holding
JOIN seat AS here ON here.company_id = shareholder_id
JOIN seat AS there ON there.company_id = issuer_id
WHERE shares > 0 GROUP BY ALL
"""

SIMILAR_SHAREHOLDER_BASES = f"""{WITH_POSITIONS}, base AS (
  SELECT stock_id, shareholder_id, count(*) OVER (PARTITION BY stock_id) AS size
  FROM holding WHERE shares > 0 QUALIFY size >= 5
)
SELECT a.stock_id AS stock_id_a, b.stock_id AS stock_id_b, count(*) AS common_owners,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM base AS a JOIN base AS b ON a.shareholder_id = b.shareholder_id AND a.stock_id < b.stock_id
GROUP BY a.stock_id, b.stock_id, a.size, b.size HAVING similarity >= 0.5
"""
