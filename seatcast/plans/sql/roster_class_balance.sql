SELECT CAST(coalesce(is_standing = 'Y', false) AS INTEGER) AS y_standing, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM roster WHERE alight_stop_id IS NOT NULL
GROUP BY 1
