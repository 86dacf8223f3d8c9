"""DuckDB queries for shareholder registrations and removals."""

from shareledger.changes.ids_sql import HIGHEST_HOLDER_ID
from shareledger.changes.requests_sql import REQUEST

REGISTERED_PEOPLE = f"""
WITH {REQUEST}
SELECT request_id, {HIGHEST_HOLDER_ID} + row_number() OVER (ORDER BY request_id) AS shareholder_id,
       'Direct_Holder' AS type, first_name, last_name
FROM request WHERE kind = 'register_holder'
"""

REGISTERED_COMPANIES = f"""
WITH {REQUEST}, seated AS (
  SELECT request_id, company_name, count(place_id) <= 1 AS clear, min(place_id) AS place_id
  FROM request LEFT JOIN place USING (city, country) WHERE kind = 'register_company' GROUP BY ALL
)
SELECT request_id, if(clear, 'applied', 'ambiguous') AS status,
       if(clear, {HIGHEST_HOLDER_ID} + count(*) FILTER (clear) OVER (ORDER BY request_id), NULL)
         AS company_id,
       company_name, if(clear, place_id, NULL) AS place_id
FROM seated
"""

REMAINING_PEOPLE = f"""
WITH {REQUEST}
SELECT * FROM direct_holder
ANTI JOIN (FROM request WHERE kind = 'remove_holder') USING (first_name, last_name)
"""
