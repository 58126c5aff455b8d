WITH c AS (
  SELECT route_id, hour, board_datetime, CAST(standing_seconds AS DOUBLE) AS y FROM roster
  WHERE alight_stop_id IS NOT NULL AND is_standing = 'Y' AND standing_seconds IS NOT NULL
    AND NOT isnan(standing_seconds)
), train AS (SELECT * FROM c WHERE board_datetime < TIMESTAMP '2024-12-01 00:00:00'),
valid AS (SELECT * FROM c WHERE NOT coalesce(board_datetime < TIMESTAMP '2024-12-01 00:00:00', false)),
g AS (SELECT route_id, hour, avg(y) AS m FROM train GROUP BY ALL),
scored AS (
  SELECT v.y, coalesce(g.m, (SELECT avg(y) FROM train)) AS p
  FROM valid v LEFT JOIN g USING (route_id, hour)
)
SELECT avg(abs(y - p)) AS mae, count(*) AS rows FROM scored
