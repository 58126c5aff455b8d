WITH c AS (
  SELECT route_id, hour, board_datetime, CASE WHEN is_standing = 'Y' THEN 1 ELSE 0 END AS y
  FROM roster WHERE alight_stop_id IS NOT NULL
), train AS (SELECT * FROM c WHERE board_datetime < TIMESTAMP '2024-12-01 00:00:00'),
valid AS (SELECT * FROM c WHERE NOT coalesce(board_datetime < TIMESTAMP '2024-12-01 00:00:00', false)),
g AS (SELECT route_id, hour, avg(y) AS m FROM train GROUP BY ALL),
scored AS (
  SELECT v.y, coalesce(g.m, (SELECT avg(y) FROM train)) AS s
  FROM valid v LEFT JOIN g USING (route_id, hour)
), counts AS (
  SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scored
), pairs AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS w
  FROM scored p JOIN scored n ON p.y = 1 AND n.y = 0
)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN w / (pos * neg) END AS auc, pos AS positives, neg AS negatives
FROM counts, pairs
