SELECT CASE WHEN is_holiday THEN 'holiday' WHEN weekday IN ('SAT', 'SUN') THEN 'weekend' ELSE 'workday' END AS day_kind,
       hour, count(*) AS riders, count(*) FILTER (WHERE is_standing = 'Y') AS standing,
       count(*) FILTER (WHERE is_standing = 'Y') / count(*) AS standing_share
FROM roster WHERE alight_stop_id IS NOT NULL
GROUP BY ALL
