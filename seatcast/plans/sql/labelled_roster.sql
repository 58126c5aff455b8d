SELECT ride_id, board_datetime, route_id, board_stop_id, alight_stop_id, weekday, weather, hour,
       is_holiday, CASE WHEN isnan(headway_sec) THEN NULL ELSE headway_sec END AS headway_sec,
       standing_seconds, CAST(coalesce(is_standing = 'Y', false) AS INTEGER) AS y_standing
FROM roster WHERE alight_stop_id IS NOT NULL
