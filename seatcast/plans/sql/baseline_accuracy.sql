WITH c AS (
  SELECT route_id, hour, board_datetime, CASE WHEN is_standing = 'Y' THEN 1 ELSE 0 END AS y
  FROM roster WHERE alight_stop_id IS NOT NULL
), train AS (SELECT * FROM c WHERE board_datetime < TIMESTAMP '2024-12-01 00:00:00'),
valid AS (SELECT * FROM c WHERE NOT coalesce(board_datetime < TIMESTAMP '2024-12-01 00:00:00', false)),
g AS (SELECT route_id, hour, avg(y) AS m FROM train GROUP BY ALL),
scored AS (
  SELECT v.y, coalesce(g.m, (SELECT avg(y) FROM train)) AS s
  FROM valid v LEFT JOIN g USING (route_id, hour)
)
SELECT avg(CASE WHEN (CASE WHEN s >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS rows
FROM scored
