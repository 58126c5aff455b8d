WITH train AS (
  SELECT * FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
)
SELECT 'route_id' AS feature, count(DISTINCT route_id) AS categories FROM train
UNION ALL SELECT 'board_stop_id', count(DISTINCT board_stop_id) FROM train
UNION ALL SELECT 'alight_stop_id', count(DISTINCT alight_stop_id) FROM train
UNION ALL SELECT 'weekday', count(DISTINCT weekday) FROM train
UNION ALL SELECT 'weather', count(DISTINCT weather) FROM train
