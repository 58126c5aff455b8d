SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support
FROM roster WHERE alight_stop_id IS NOT NULL
GROUP BY ALL
