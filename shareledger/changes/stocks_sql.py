"""DuckDB queries for stock request outcomes."""

from shareledger.changes.ids_sql import HIGHEST_STOCK_ID
from shareledger.changes.requests_sql import REQUEST


def _build_outcomes_sql(kind: str, extra_checks: str, time_start: str) -> str:
    return f"""
WITH {REQUEST}, matched AS (
  SELECT request_id, price, authorized, count(DISTINCT company_id) AS companies,
         min(company_id) AS company_id, min(company.stock_id) AS held,
         count(DISTINCT currency.currency_id) AS currencies,
         min(currency.currency_id) AS currency_id
  FROM request LEFT JOIN company ON company.name = company_name
  LEFT JOIN currency ON currency.name = currency_name
  WHERE kind = '{kind}' GROUP BY ALL
), decided AS (
  SELECT *,
         request_id > min(request_id) FILTER (currencies <= 1) OVER (PARTITION BY company_id)
           AS late,
         CASE WHEN companies = 0 THEN 'not_found' WHEN companies > 1 THEN 'ambiguous'
              {extra_checks} ELSE 'applied' END AS status
  FROM matched
), applied AS (
  SELECT request_id, company_id,
         {HIGHEST_STOCK_ID} + row_number() OVER (ORDER BY request_id) AS stock_id,
         price AS starting_price, currency_id, authorized, TIMESTAMP '{time_start}' AS time_start
  FROM decided WHERE status = 'applied'
)
SELECT request_id, status, applied.* EXCLUDE (request_id)
FROM decided LEFT JOIN applied USING (request_id)
"""


ASSIGNED_STOCKS = _build_outcomes_sql(
    "assign_stock",
    "WHEN currencies > 1 THEN 'ambiguous' WHEN late THEN 'duplicate'",
    "2024-06-01 00:00:00",
)

DECLARED_STOCKS = _build_outcomes_sql(
    "declare_stock",
    "WHEN held IS NOT NULL OR late THEN 'skipped' WHEN currencies > 1 THEN 'ambiguous'",
    "2024-06-01 12:34:56",
)
