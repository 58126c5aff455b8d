SELECT ride_id, route_id, board_stop_id, alight_stop_id, weekday, weather, hour, is_holiday, headway_sec
FROM roster
WHERE route_id IS NOT NULL AND board_stop_id IS NOT NULL AND alight_stop_id IS NOT NULL
  AND weekday IS NOT NULL AND weather IS NOT NULL AND hour IS NOT NULL AND is_holiday IS NOT NULL
  AND headway_sec IS NOT NULL AND NOT isnan(headway_sec)
