"""DuckDB query for merging duplicate holders, comparing all pairs with the same first name."""

# DuckDB's edit distance counts bytes, so strip the names' common prefix by code point instead.
MERGED_DUPLICATE_HOLDERS = """
WITH RECURSIVE people AS (
  SELECT direct_holder_id AS id, lower(nfc_normalize(trim(first_name, ' '))) AS given,
         lower(nfc_normalize(trim(last_name, ' '))) AS family
  FROM direct_holder WHERE given <> '' AND family <> ''
), pairs AS (
  SELECT a.id, b.id AS other, a.family AS x, b.family AS y,
         len([n FOR n IN range(1, length(x) + 1) IF x[1:n] = y[1:n]]) AS same
  FROM people a JOIN people b ON a.given = b.given AND b.id < a.id
  WHERE abs(length(a.family) - length(b.family)) <= 1
), matches AS (
  SELECT id, min_by(other, (x <> y, other)) AS matched FROM pairs
  WHERE x[same + 2:] IN (y[same + 1:], y[same + 2:]) OR x[same + 1:] = y[same + 2:] GROUP BY id
), chains AS (
  FROM matches UNION ALL SELECT c.id, m.matched FROM chains c JOIN matches m ON m.id = c.matched
), survivors AS (
  SELECT id, min(matched) AS survivor_id FROM chains GROUP BY id
), legs AS (
  SELECT trade_id, stock_id, buyer_id AS id, shares FROM trade
  UNION ALL SELECT trade_id, stock_id, seller_id, -shares FROM trade
), merged AS (
  SELECT coalesce(survivor_id, id) AS holder, stock_id
  FROM legs LEFT JOIN survivors USING (id) GROUP BY ALL HAVING sum(shares) <> 0
)
SELECT id AS direct_holder_id, survivor_id,
       (SELECT count(DISTINCT trade_id) FROM legs WHERE legs.id = s.id) AS trades_moved,
       (SELECT count(*) FROM merged WHERE holder = survivor_id) AS survivor_positions
FROM survivors s
"""
