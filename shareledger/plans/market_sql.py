"""DuckDB SQL queries for the market reports."""

from shareledger.functions.decimals_sql import divide_rounded_sql, to_units_sql
from shareledger.plans.currencies_sql import QUOTED_RATE

_VALUE_UNITS = (
    f"sum({to_units_sql('price_total', 2)} * {to_units_sql('exchange_rate', 6)})"
)

DAILY_PRICE_BARS = """
SELECT stock_id, stock_ex_id, transaction_time::DATE AS trade_date,
       first(price_total / shares ORDER BY transaction_time, trade_id) AS open_price,
       max(price_total / shares) AS high_price, min(price_total / shares) AS low_price,
       last(price_total / shares ORDER BY transaction_time, trade_id) AS close_price,
       count(*) AS trades, sum(shares)::DECIMAL(28,4) AS volume,
       sum(price_total) / sum(shares) AS average_price
FROM trade WHERE stock_ex_id IS NOT NULL AND shares > 0 AND price_total > 0 GROUP BY ALL
"""

TRADES_AT_QUOTED_PRICE = """
SELECT trade_id, price AS quoted_price, time_start AS quote_start,
       price_total / nullif(shares::DOUBLE * price, 0) AS price_ratio
FROM trade LEFT JOIN stock_price AS quote
  ON quote.stock_id = trade.stock_id AND quote.stock_ex_id = trade.stock_ex_id AND price IS NOT NULL
  AND time_start <= transaction_time AND coalesce(time_end, 'infinity') > transaction_time
WHERE trade.stock_ex_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY time_start DESC, price DESC) = 1
"""

EXCHANGE_TURNOVER_ROLLUP = f"""
WITH {QUOTED_RATE}
SELECT stock_ex_id, date_trunc('month', transaction_time)::DATE AS month_start, count(*) AS trades,
       sum(shares)::DECIMAL(28,4) AS shares,
       count(*) FILTER (price_total IS NULL OR exchange_rate IS NULL) AS unvalued_trades,
       {divide_rounded_sql(_VALUE_UNITS, "1000000", 2)} AS turnover
FROM trade SEMI JOIN stock_exchange USING (stock_ex_id) LEFT JOIN quoted_rate USING (stock_ex_id)
GROUP BY ROLLUP (stock_ex_id, month_start) HAVING count(*) > 0
"""

CHAINED_CURRENCY_TURNOVER = """
WITH RECURSIVE route(currency_id, stops, rate) USING KEY (currency_id) AS (
  SELECT 1::BIGINT, []::BIGINT[], 1::DOUBLE
  UNION
  SELECT from_currency_id, min(list_prepend(to_currency_id, stops)),
         arg_min(exchange_rate * rate, list_prepend(to_currency_id, stops))
  FROM route JOIN currency_conversion ON to_currency_id = currency_id
  WHERE from_currency_id NOT IN (SELECT currency_id FROM recurring.route)
  GROUP BY from_currency_id
)
SELECT stock_id, stock_ex_id, sum(price_total)::DECIMAL(28,2) AS local_turnover,
       len(stops)::INT AS hops, rate, sum(price_total) * rate AS turnover
FROM trade JOIN stock_exchange USING (stock_ex_id) LEFT JOIN route USING (currency_id)
WHERE price_total IS NOT NULL GROUP BY stock_id, stock_ex_id, stops, rate
"""

CROSS_LISTING_SPREADS = f"""
WITH {QUOTED_RATE}, daily AS (
  SELECT stock_id, stock_ex_id, transaction_time::DATE AS trade_date,
         {divide_rounded_sql(_VALUE_UNITS, f"100 * sum({to_units_sql('shares', 4)})", 2)} AS price
  FROM trade JOIN quoted_rate USING (stock_ex_id) JOIN stock_listing USING (stock_id, stock_ex_id)
  WHERE shares > 0 AND price_total > 0 GROUP BY ALL
)
SELECT stock_id, trade_date, count(*) AS exchanges,
       first(stock_ex_id ORDER BY price, stock_ex_id) AS low_ex_id, min(price) AS low_price,
       first(stock_ex_id ORDER BY price DESC, stock_ex_id) AS high_ex_id, max(price) AS high_price,
       (max(price) - min(price))::DECIMAL(28,2) AS spread
FROM daily GROUP BY ALL HAVING count(*) > 1
"""

DAILY_NET_SETTLEMENT = """
SELECT shareholder_id, transaction_time::DATE AS trade_date, currency_id, count(*) AS trades,
       sum(pays)::DECIMAL(28,2) AS paid, sum(gets)::DECIMAL(28,2) AS received,
       (sum(gets) - sum(pays))::DECIMAL(28,2) AS net_amount
FROM (SELECT *, unnest([buyer_id, seller_id]) AS shareholder_id,
             unnest([price_total, 0]) AS pays, unnest([0, price_total]) AS gets
      FROM trade JOIN stock_exchange USING (stock_ex_id)
      WHERE price_total IS NOT NULL AND buyer_id <> seller_id)
GROUP BY ALL
"""
