WITH r AS (
  SELECT route_id, hour, CASE WHEN isnan(headway_sec) THEN NULL ELSE CAST(headway_sec AS DOUBLE) END AS h
  FROM roster
)
SELECT route_id, hour, count(*) AS rows, count(*) FILTER (WHERE h IS NULL) AS missing,
       avg(h) AS mean_headway, stddev_samp(h) AS stddev_headway
FROM r GROUP BY ALL
