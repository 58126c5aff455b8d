SELECT NOT coalesce(board_datetime < TIMESTAMP '2024-12-01 00:00:00', false) AS is_valid,
       count(*) AS rows_a,
       count(*) FILTER (WHERE is_standing = 'Y') AS standing,
       count(*) FILTER (WHERE is_standing = 'Y' AND standing_seconds IS NOT NULL) AS rows_b,
       avg(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y' AND standing_seconds IS NOT NULL)
         AS mean_standing_seconds
FROM roster WHERE alight_stop_id IS NOT NULL
GROUP BY 1
