WITH support AS (
  SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support
  FROM roster WHERE alight_stop_id IS NOT NULL GROUP BY ALL
)
SELECT r.ride_id, r.route_id, r.board_stop_id, r.alight_stop_id, r.hour, s.support
FROM roster r JOIN support s USING (route_id, board_stop_id, alight_stop_id, hour)
WHERE r.route_id IS NOT NULL AND r.board_stop_id IS NOT NULL AND r.alight_stop_id IS NOT NULL
  AND r.weekday IS NOT NULL AND r.weather IS NOT NULL AND r.hour IS NOT NULL AND r.is_holiday IS NOT NULL
  AND r.headway_sec IS NOT NULL AND NOT isnan(r.headway_sec)
  AND s.support >= 100
