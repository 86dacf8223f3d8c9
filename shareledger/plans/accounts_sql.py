"""DuckDB SQL queries for the account history reports."""

from shareledger.plans.currencies_sql import QUOTED_RATE

WITH_STATEMENT_LINES = """
WITH change AS (
  SELECT shareholder_id, trade_id, stock_id, transaction_time,
         sum(signed)::DECIMAL(18,4) AS share_change
  FROM (SELECT *, unnest([buyer_id, seller_id]) AS shareholder_id,
               unnest([shares, -shares]) AS signed FROM trade)
  WHERE shareholder_id IS NOT NULL GROUP BY ALL
), line AS (
  SELECT *, (sum(share_change) OVER (
    PARTITION BY shareholder_id, stock_id ORDER BY transaction_time, trade_id
  ))::DECIMAL(28,4) AS balance
  FROM change
)"""

HOLDER_STATEMENTS = f"{WITH_STATEMENT_LINES} SELECT * FROM line"

SHORT_POSITION_SPELLS = f"""{WITH_STATEMENT_LINES}, marked AS (
  SELECT line.*, row_number() OVER account AS step,
         lead(transaction_time) OVER account AS next_time,
         count(*) FILTER (balance >= 0) OVER account AS spell
  FROM line JOIN company USING (stock_id) WHERE shareholder_id <> company_id
  WINDOW account AS (PARTITION BY shareholder_id, stock_id ORDER BY transaction_time, trade_id)
)
SELECT shareholder_id, stock_id, first(trade_id ORDER BY step) AS start_trade_id,
       min(transaction_time) AS start_time, last(next_time ORDER BY step) AS end_time,
       min(balance) AS deepest_balance
FROM marked WHERE balance < 0 GROUP BY shareholder_id, stock_id, spell
"""

STAKE_THRESHOLD_CROSSINGS = f"""{WITH_STATEMENT_LINES}, assessed AS (
  SELECT line.*, company_id,
         (sum(if(shareholder_id = company_id, -share_change, 0)) OVER (
           PARTITION BY stock_id ORDER BY transaction_time, trade_id
         ))::DECIMAL(28,4) AS outstanding,
         outstanding > 0 AND balance * 20 >= outstanding AS substantial
  FROM line JOIN company USING (stock_id)
)
SELECT trade_id, shareholder_id, stock_id, transaction_time,
       if(substantial, 'up', 'down') AS direction, balance, outstanding
FROM assessed WHERE shareholder_id <> company_id
QUALIFY substantial <> lag(substantial, 1, false) OVER (
  PARTITION BY shareholder_id, stock_id ORDER BY transaction_time, trade_id)
"""

FIFO_TAX_LOTS = f"""
WITH {QUOTED_RATE}, lot AS (
  SELECT shareholder_id, stock_id, buys, trade_id, shares,
         price_total::DOUBLE * exchange_rate / shares AS unit_value,
         sum(shares) OVER (
           PARTITION BY shareholder_id, stock_id, buys ORDER BY transaction_time, trade_id) AS until
  FROM (SELECT *, unnest([buyer_id, seller_id]) AS shareholder_id, unnest([true, false]) AS buys
        FROM trade WHERE shares > 0 AND buyer_id IS DISTINCT FROM seller_id)
  LEFT JOIN company USING (stock_id) LEFT JOIN quoted_rate USING (stock_ex_id)
  WHERE shareholder_id IS NOT NULL AND shareholder_id IS DISTINCT FROM company_id
), overlap AS (
  SELECT sale.trade_id AS sell_trade_id, buy.trade_id AS buy_trade_id, shareholder_id, stock_id,
         least(sale.until, buy.until)
           - greatest(sale.until - sale.shares, buy.until - buy.shares) AS quantity,
         buy.unit_value AS paid, sale.unit_value AS received
  FROM lot AS sale JOIN lot AS buy USING (shareholder_id, stock_id)
  WHERE buy.buys AND NOT sale.buys
)
SELECT sell_trade_id, buy_trade_id, shareholder_id, stock_id, quantity::DECIMAL(18,4) AS shares,
       quantity * paid AS cost, quantity * received AS proceeds
FROM overlap WHERE quantity > 0
"""
