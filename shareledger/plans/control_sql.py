"""DuckDB queries for the ownership graph reports."""

from shareledger.plans.positions_sql import WITH_POSITIONS

_WITH_STAKES = f"""{WITH_POSITIONS}, stake AS (
  SELECT shareholder_id AS holder_id, issuer_id AS company_id, shares,
         sum(shares) OVER (PARTITION BY issuer_id) AS held,
         shareholder_id IN (SELECT company_id FROM company) AS corporate
  FROM holding WHERE shares > 0
)"""

STAKES = f"{_WITH_STAKES} SELECT holder_id, company_id, shares, held FROM stake"

ULTIMATE_PARENTS = f"""{_WITH_STAKES}, parent AS (
  SELECT company.company_id, holder_id AS parent_id
  FROM company LEFT JOIN stake
    ON stake.company_id = company.company_id AND corporate AND 2 * shares > held
), descent AS (
  SELECT company_id, company_id AS ultimate_parent_id, 0 AS depth
  FROM parent WHERE parent_id IS NULL
  UNION ALL
  SELECT parent.company_id, ultimate_parent_id, depth + 1
  FROM descent JOIN parent ON parent_id = descent.company_id
)
SELECT company_id, parent_id, ultimate_parent_id, depth, depth IS NULL AS circular
FROM parent LEFT JOIN descent USING (company_id)
"""

CROSS_HOLDING_GROUPS = f"""{_WITH_STAKES}, tie AS (
  SELECT unnest([holder_id, company_id]) AS here, unnest([company_id, holder_id]) AS there
  FROM stake WHERE corporate AND 5 * shares >= held
), reach AS (
  SELECT company_id, company_id AS other FROM company
  UNION
  SELECT company_id, there FROM reach JOIN tie ON here = other
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY company_id
"""

CIRCULAR_OWNERSHIP = f"""{_WITH_STAKES}, link AS (
  SELECT holder_id AS here, company_id AS there FROM stake WHERE corporate AND 10 * shares >= held
), reach AS (
  SELECT here, there FROM link
  UNION
  SELECT reach.here, link.there FROM reach JOIN link ON link.here = reach.there
)
SELECT here AS company_id, min(there) AS ring_id, count(*) AS ring_size
FROM (SELECT here, there FROM reach INTERSECT SELECT there, here FROM reach) GROUP BY here
"""

LOOK_THROUGH_OWNERSHIP = f"""{_WITH_STAKES}, link AS (
  SELECT holder_id, company_id, shares / held AS weight FROM stake WHERE 20 * shares >= held
), chain AS (
  SELECT direct_holder_id, company_id, weight, 1 AS links
  FROM direct_holder JOIN link ON holder_id = direct_holder_id
  UNION ALL
  SELECT direct_holder_id, link.company_id, chain.weight * link.weight, links + 1
  FROM chain JOIN link ON holder_id = chain.company_id WHERE links < 10
)
SELECT direct_holder_id, company_id, sum(if(links = 1, weight, 0)) AS direct_stake,
       sum(weight) AS total_stake
FROM chain GROUP BY ALL HAVING total_stake >= 0.25
"""
