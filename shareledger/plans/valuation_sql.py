"""DuckDB queries for the valuation reports."""

from shareledger.functions.decimals_sql import divide_rounded_sql, to_units_sql
from shareledger.plans.currencies_sql import QUOTED_RATE
from shareledger.plans.positions_sql import WITH_POSITIONS

WITH_UNIT_VALUES = f"""{WITH_POSITIONS}, {QUOTED_RATE}, valued AS (
  SELECT DISTINCT ON (stock_id) stock_id, stock_ex_id,
         price::DECIMAL(38,2) * exchange_rate AS unit_value,
         {to_units_sql("price", 2)} * {to_units_sql("exchange_rate", 6)} AS value_units
  FROM stock_price JOIN quoted_rate USING (stock_ex_id)
  WHERE time_end IS NULL AND price IS NOT NULL
  ORDER BY time_start DESC, stock_ex_id, price DESC
)"""

PORTFOLIO_VALUATION = f"""{WITH_UNIT_VALUES}
SELECT shareholder_id, count(*) AS holdings, count(*) - count(unit_value) AS unvalued_holdings,
       {divide_rounded_sql(f"sum({to_units_sql('shares', 4)} * value_units)", "10000000000", 2)} AS total_value
FROM holding SEMI JOIN shareholder USING (shareholder_id) LEFT JOIN valued USING (stock_id)
GROUP BY shareholder_id
"""

MARKET_CAPITALIZATION = f"""{WITH_UNIT_VALUES}
SELECT stock_id, company_name, outstanding, unit_value,
       {divide_rounded_sql(f"{to_units_sql('outstanding', 4)} * value_units", "10000000000", 2)} AS market_cap,
       if(market_cap IS NULL, NULL, rank() OVER (ORDER BY market_cap DESC NULLS LAST)) AS cap_rank
FROM issuer LEFT JOIN issued USING (stock_id) LEFT JOIN valued USING (stock_id)
"""
