WITH m AS (
  SELECT route_id, board_stop_id, alight_stop_id, hour, CAST(date_trunc('month', board_datetime) AS DATE) AS month,
         count(*) AS riders, avg(CASE WHEN is_standing = 'Y' THEN 1.0 ELSE 0.0 END) AS standing_share
  FROM roster WHERE alight_stop_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, standing_share - lag(standing_share) OVER (
           PARTITION BY route_id, board_stop_id, alight_stop_id, hour ORDER BY month) AS share_change
FROM m
