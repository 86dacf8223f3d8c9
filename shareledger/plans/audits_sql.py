"""DuckDB queries for the ledger audits."""

from shareledger.plans.positions_sql import WITH_POSITIONS
from shareledger.sources.schemas import LEDGER_SCHEMAS

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER ({column} IS NULL) AS null_count FROM {table}"
    for table, schema in LEDGER_SCHEMAS.items()
    for column in schema.names
)

_REFERENCING_COLUMNS = {
    "shareholder_id FROM shareholder": (
        "trade.buyer_id trade.seller_id direct_holder.direct_holder_id company.company_id"
    ),
    "stock_id FROM company WHERE stock_id IS NOT NULL": (
        "trade.stock_id shares_authorized.stock_id stock_listing.stock_id stock_price.stock_id"
    ),
    "stock_ex_id FROM stock_exchange": (
        "trade.stock_ex_id stock_listing.stock_ex_id stock_price.stock_ex_id"
    ),
    "currency_id FROM currency": (
        "company.currency_id stock_exchange.currency_id "
        "currency_conversion.from_currency_id currency_conversion.to_currency_id"
    ),
    "place_id FROM place": "company.place_id",
}

LEDGER_REFERENCE_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, "
    f"count(*) AS row_count FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target}) GROUP BY {column}"
    for target, columns in _REFERENCING_COLUMNS.items()
    for table, column in (name.split(".") for name in columns.split())
)

HOLDER_REGISTER_AUDIT = f"""{WITH_POSITIONS}, holder AS (
  SELECT shareholder_id, max(type) AS type, count(detail) AS details, max(detail) AS detail
  FROM (SELECT shareholder_id, type, NULL AS detail FROM shareholder
        UNION ALL SELECT direct_holder_id, NULL, 'Direct_Holder' FROM direct_holder
        UNION ALL SELECT company_id, NULL, 'Company' FROM company)
  GROUP BY shareholder_id
)
SELECT shareholder_id, type,
       CASE WHEN type IS NULL THEN 'unregistered' WHEN details = 2 THEN 'person_and_company'
            WHEN details = 0 THEN 'no_details' WHEN detail <> type THEN 'wrong_type' END AS fault,
       (SELECT count(*) FROM balance
        WHERE balance.shareholder_id = holder.shareholder_id AND shares <> 0) AS positions
FROM holder WHERE fault IS NOT NULL
"""

VALIDITY_INTERVAL_AUDIT = """
WITH version AS (
  SELECT 'shares_authorized' AS table_name, stock_id, NULL::BIGINT AS stock_ex_id,
         time_start, time_end
  FROM (SELECT DISTINCT * FROM shares_authorized)
  UNION ALL
  SELECT 'stock_price', stock_id, stock_ex_id, time_start, time_end
  FROM (SELECT DISTINCT * FROM stock_price)
), followed AS (
  SELECT *, lead(time_start) OVER (
    PARTITION BY table_name, stock_id, stock_ex_id ORDER BY time_start, time_end NULLS LAST
  ) AS next_start
  FROM version
)
SELECT table_name, stock_id, stock_ex_id, count(*) AS versions,
       count(*) FILTER (time_end IS NULL) AS open_rows,
       count(*) FILTER (time_end < next_start) AS gaps,
       count(next_start) FILTER (time_end IS NULL OR time_end > next_start) AS "overlaps",
       count(*) FILTER (time_end < time_start) AS reversed_rows
FROM followed GROUP BY ALL HAVING gaps + "overlaps" + reversed_rows > 0 OR open_rows <> 1
"""

SHARE_RECONCILIATION = f"""{WITH_POSITIONS}, part AS (
  SELECT stock_id, shares, CASE WHEN shareholder_id = issuer_id THEN 'issuer'
                                WHEN type IS NULL THEN 'unregistered' ELSE 'registered' END AS who
  FROM balance JOIN issuer USING (stock_id) LEFT JOIN shareholder USING (shareholder_id)
  UNION ALL SELECT stock_id, shares, 'nobody' FROM trade WHERE buyer_id IS NULL
  UNION ALL SELECT stock_id, -shares, 'nobody' FROM trade WHERE seller_id IS NULL
)
SELECT stock_id, sum(if(who = 'issuer', -shares, 0))::DECIMAL(28,4) AS outstanding,
       sum(if(who = 'registered', shares, 0))::DECIMAL(28,4) AS registered_shares,
       sum(if(who = 'unregistered', shares, 0))::DECIMAL(28,4) AS unregistered_shares,
       sum(if(who = 'nobody', shares, 0))::DECIMAL(28,4) AS unassigned_shares,
       outstanding = registered_shares AS balanced
FROM issuer LEFT JOIN part USING (stock_id) GROUP BY stock_id
"""
