"""DuckDB query for value at risk, applying every scenario to every holding."""

from shareledger.plans.valuation_sql import WITH_UNIT_VALUES

PORTFOLIO_VALUE_AT_RISK = f"""{WITH_UNIT_VALUES}, scenarios AS (
  SELECT day, day - if(isodow(day) = 1, 3, 1) AS eve
  FROM (SELECT unnest(generate_series(
          min(time_start)::DATE, max(time_start)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM stock_price)
  WHERE isodow(day) <= 5
), closes AS (
  SELECT stock_id, time_start::DATE AS day, max_by(price, (time_start, price))::DOUBLE AS close
  FROM stock_price SEMI JOIN valued USING (stock_id, stock_ex_id) WHERE price > 0 GROUP BY ALL
), moves AS (
  SELECT g.stock_id, g.day, coalesce(today.close / earlier.close - 1, 0) AS move
  FROM (SELECT stock_id, day, eve FROM valued, scenarios) g
  ASOF LEFT JOIN closes today ON today.stock_id = g.stock_id AND g.day >= today.day
  ASOF LEFT JOIN closes earlier ON earlier.stock_id = g.stock_id AND g.eve >= earlier.day
), exposures AS (
  SELECT shareholder_id, stock_id, shares::DOUBLE * unit_value::DOUBLE AS exposure
  FROM holding SEMI JOIN shareholder USING (shareholder_id) JOIN valued USING (stock_id)
), tails AS (
  SELECT shareholder_id, -sum(exposure * move) AS loss
  FROM exposures JOIN moves USING (stock_id) GROUP BY shareholder_id, day
  QUALIFY row_number() OVER (PARTITION BY shareholder_id ORDER BY loss DESC)
          <= (SELECT ceil(count(*) / 100) FROM scenarios)
)
SELECT shareholder_id, gross_exposure, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT shareholder_id, sum(abs(exposure)) AS gross_exposure FROM exposures GROUP BY ALL)
LEFT JOIN tails USING (shareholder_id) GROUP BY ALL
"""
