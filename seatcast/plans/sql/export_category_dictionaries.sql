WITH train AS (
  SELECT * FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
), models AS (
  SELECT 'A' AS model, * FROM train
  UNION ALL SELECT 'B' AS model, * FROM train WHERE is_standing = 'Y'
), vals AS (
  SELECT DISTINCT model, 'route_id' AS feature, route_id AS value FROM models WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT model, 'board_stop_id', board_stop_id FROM models WHERE board_stop_id IS NOT NULL
  UNION SELECT DISTINCT model, 'alight_stop_id', alight_stop_id FROM models WHERE alight_stop_id IS NOT NULL
  UNION SELECT DISTINCT model, 'weekday', weekday FROM models WHERE weekday IS NOT NULL
  UNION SELECT DISTINCT model, 'weather', weather FROM models WHERE weather IS NOT NULL
)
SELECT model, feature, value,
       CAST(row_number() OVER (PARTITION BY model, feature ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM vals
