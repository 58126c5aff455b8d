SELECT route_id, usertype_code, count(*) AS riders,
       count(*) FILTER (WHERE is_standing = 'Y') AS standing,
       count(*) FILTER (WHERE is_standing = 'Y') / count(*) AS standing_share,
       coalesce(sum(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y'), 0.0) AS total_standing_seconds
FROM roster
WHERE alight_stop_id IS NOT NULL AND usertype_code IN ('02', '04', '05')
GROUP BY ALL
