"""DuckDB queries for the trading reports."""

from shareledger.plans.currencies_sql import QUOTED_RATE
from shareledger.plans.positions_sql import WITH_POSITIONS

BLOCK_TRADE_NOTICES = """
SELECT trade_id, transaction_time, stock_symbol, company.name AS company_name,
       stock_exchange.symbol AS exchange_symbol, shares, price_total,
       currency.symbol AS currency_symbol
FROM trade JOIN stock_listing USING (stock_id, stock_ex_id)
JOIN stock_exchange USING (stock_ex_id) JOIN currency USING (currency_id)
JOIN company USING (stock_id)
WHERE shares > 50000
"""

BLOCK_TRADES = f"SELECT * EXCLUDE (transaction_time) FROM ({BLOCK_TRADE_NOTICES})"

_LAST_TRADE = """
SELECT name AS exchange_name, stock_symbol, max(written) AS last_trade_time
FROM stock_listing LEFT JOIN stock_exchange USING (stock_ex_id)
LEFT JOIN (SELECT stock_id, strftime(transaction_time, '{layout}') AS written FROM trade)
  USING (stock_id)
GROUP BY ALL ORDER BY exchange_name
"""

LAST_TRADE_PER_LISTING = _LAST_TRADE.format(layout="%Y-%m-%d %H:%M:%S")

LAST_TRADE_PER_LISTING_AS_WRITTEN = _LAST_TRADE.format(layout="%Y-%m-%d %H:%m:%S")

LARGEST_TRADE_BY_SHARES = """
SELECT trade_id, name AS company_name, shares
FROM (FROM trade WHERE stock_ex_id IS NOT NULL QUALIFY rank() OVER (ORDER BY shares DESC) = 1)
JOIN company USING (stock_id) SEMI JOIN stock_exchange USING (stock_ex_id)
"""

LARGEST_TRADE_BY_VALUE = f"""
WITH {QUOTED_RATE}
SELECT trade_id, stock_id, price_total::DECIMAL(38,2) * exchange_rate AS converted_price
FROM trade JOIN quoted_rate USING (stock_ex_id)
QUALIFY converted_price = max(converted_price) OVER ()
"""

MOST_TRADED_STOCK = """
SELECT name AS company_name, volume::DECIMAL(28,4) AS shares
FROM (SELECT stock_id, sum(shares) AS volume FROM trade WHERE seller_id IS NOT NULL
      GROUP BY stock_id QUALIFY rank() OVER (ORDER BY volume DESC) = 1)
JOIN company USING (stock_id)
"""

TOP_STOCK_PER_EXCHANGE = """
SELECT name AS exchange_name, stock_symbol, volume::DECIMAL(28,4) AS shares
FROM (SELECT stock_id, stock_ex_id, sum(shares) AS volume FROM trade GROUP BY stock_id, stock_ex_id
      QUALIFY rank() OVER (PARTITION BY stock_ex_id ORDER BY volume DESC) = 1)
JOIN stock_listing USING (stock_id, stock_ex_id) JOIN stock_exchange USING (stock_ex_id)
ORDER BY exchange_name, stock_symbol
"""

TRADES_ON_EXCHANGE = """
SELECT company.name AS company_name, stock_id
FROM trade JOIN stock_exchange USING (stock_ex_id) JOIN company USING (stock_id)
WHERE stock_exchange.name = 'Korvane Stock Exchange'
"""

TRADE_LARGEST_HOLDING = f"""{WITH_POSITIONS}
SELECT trade_id, company_name,
       (SELECT max(shares) FROM positions WHERE positions.stock_id = trade.stock_id) AS max_holding
FROM trade JOIN issuer USING (stock_id) SEMI JOIN stock_exchange USING (stock_ex_id)
ORDER BY trade_id
"""
