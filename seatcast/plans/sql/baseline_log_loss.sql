WITH c AS (
  SELECT route_id, hour, CAST(standing_seconds AS DOUBLE) AS ss,
         CASE WHEN is_standing = 'Y' THEN 1 ELSE 0 END AS y,
         CASE WHEN board_datetime < TIMESTAMP '2024-12-01 00:00:00' THEN 'train' ELSE 'valid' END AS split
  FROM roster WHERE alight_stop_id IS NOT NULL
), train AS (SELECT * FROM c WHERE split = 'train'),
tb AS (SELECT * FROM train WHERE y = 1 AND ss IS NOT NULL),
gp AS (SELECT route_id, hour, avg(y) AS m FROM train GROUP BY ALL),
gs AS (SELECT route_id, hour, avg(ss) AS m FROM tb GROUP BY ALL),
scored AS (
  SELECT c.split, c.y, c.ss,
         least(greatest(coalesce(gp.m, (SELECT avg(y) FROM train)), 1e-15), 1 - 1e-15) AS p,
         coalesce(gs.m, (SELECT avg(ss) FROM tb)) AS s
  FROM c LEFT JOIN gp USING (route_id, hour) LEFT JOIN gs USING (route_id, hour)
)
SELECT split, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
       avg((ss - s) * (ss - s)) FILTER (WHERE y = 1 AND ss IS NOT NULL) AS l2
FROM scored GROUP BY split
