WITH m AS (
  SELECT bus_type_code, CAST(date_trunc('month', board_datetime) AS DATE) AS month, count(*) AS riders,
         avg(CASE WHEN is_standing = 'Y' THEN 1.0 ELSE 0.0 END) AS standing_share,
         sum(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y') / 3600.0 AS standing_hours
  FROM roster WHERE alight_stop_id IS NOT NULL
  GROUP BY ALL
)
SELECT bus_type_code, month, riders, standing_share, standing_hours,
       standing_share - lag(standing_share) OVER (PARTITION BY bus_type_code ORDER BY month) AS share_change
FROM m
