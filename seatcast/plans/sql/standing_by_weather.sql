SELECT weather, bus_type_code, count(*) AS riders,
       avg(CASE WHEN is_standing = 'Y' THEN 1.0 ELSE 0.0 END) AS standing_share,
       avg(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y') AS mean_standing_seconds
FROM roster WHERE alight_stop_id IS NOT NULL
GROUP BY ALL
