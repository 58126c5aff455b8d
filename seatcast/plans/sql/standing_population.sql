SELECT ride_id, board_datetime, route_id, board_stop_id, alight_stop_id, hour, standing_seconds
FROM roster
WHERE alight_stop_id IS NOT NULL AND is_standing = 'Y'
  AND standing_seconds IS NOT NULL AND NOT isnan(standing_seconds)
