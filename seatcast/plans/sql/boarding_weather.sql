WITH taps AS (
  SELECT DISTINCT tap_id, board_stop_id, board_datetime FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
), located AS (
  SELECT t.*, s.area_id FROM taps t LEFT JOIN stops s ON s.stop_id = t.board_stop_id
), latest AS (
  SELECT l.tap_id, max(o.observed_at) AS observed_at
  FROM located l JOIN weather_obs o
    ON o.area_id = l.area_id AND o.observed_at <= l.board_datetime
   AND o.observed_at >= l.board_datetime - INTERVAL 3 HOUR
  GROUP BY l.tap_id
)
SELECT l.tap_id, l.area_id, x.observed_at,
       (SELECT min(lower(trim(o.weather))) FROM weather_obs o
         WHERE o.area_id = l.area_id AND o.observed_at = x.observed_at) AS weather
FROM located l LEFT JOIN latest x ON x.tap_id = l.tap_id
