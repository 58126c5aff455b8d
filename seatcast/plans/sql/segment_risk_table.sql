SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support,
       avg(CASE WHEN is_standing = 'Y' THEN 1.0 ELSE 0.0 END) AS standing_share,
       avg(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y') AS mean_standing_seconds,
       count(*) >= 10 AS enough_data
FROM roster
WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
GROUP BY route_id, board_stop_id, alight_stop_id, hour
