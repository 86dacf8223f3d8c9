"""DuckDB queries for short positions by authorization and peak holder volume."""

from shareledger.functions.decimals_sql import percent
from shareledger.plans.accounts_sql import SHORT_POSITION_SPELLS

SHORT_SPELLS_BY_AUTHORIZATION = f"""
SELECT shareholder_id, stock_id, start_trade_id, time_start AS authorized_from,
       greatest(start_time, time_start) AS overlap_start, least(end_time, time_end) AS overlap_end,
       {percent("-deepest_balance", "authorized")} AS pct_authorized
FROM ({SHORT_POSITION_SPELLS}) JOIN shares_authorized USING (stock_id)
WHERE overlap_end IS NULL OR overlap_start < overlap_end
"""

PEAK_HOLDER_VOLUME = """
WITH side AS (
  SELECT DISTINCT unnest([buyer_id, seller_id]) AS shareholder_id,
         trade_id, transaction_time, shares
  FROM trade WHERE stock_ex_id IS NOT NULL AND shares > 0
), stretch AS (
  SELECT shareholder_id, transaction_time AS peak_time,
         (sum(shares) OVER last_day)::DECIMAL(28,4) AS shares, count(*) OVER last_day AS trades
  FROM side WHERE shareholder_id IS NOT NULL
  WINDOW last_day AS (PARTITION BY shareholder_id ORDER BY transaction_time
                      RANGE INTERVAL '23:59:59.999999' PRECEDING)
)
SELECT DISTINCT ON (shareholder_id) * FROM stretch ORDER BY shares DESC, peak_time
"""
