WITH train AS (
  SELECT * FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
), vals AS (
  SELECT DISTINCT 'route_id' AS feature, route_id AS value FROM train WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT 'board_stop_id', board_stop_id FROM train WHERE board_stop_id IS NOT NULL
  UNION SELECT DISTINCT 'alight_stop_id', alight_stop_id FROM train WHERE alight_stop_id IS NOT NULL
  UNION SELECT DISTINCT 'weekday', weekday FROM train WHERE weekday IS NOT NULL
  UNION SELECT DISTINCT 'weather', weather FROM train WHERE weather IS NOT NULL
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM vals
