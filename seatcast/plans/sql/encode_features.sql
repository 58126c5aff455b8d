WITH train AS (
  SELECT * FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
), vals AS (
  SELECT DISTINCT 'route_id' AS feature, route_id AS value FROM train WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT 'board_stop_id', board_stop_id FROM train WHERE board_stop_id IS NOT NULL
  UNION SELECT DISTINCT 'alight_stop_id', alight_stop_id FROM train WHERE alight_stop_id IS NOT NULL
  UNION SELECT DISTINCT 'weekday', weekday FROM train WHERE weekday IS NOT NULL
  UNION SELECT DISTINCT 'weather', weather FROM train WHERE weather IS NOT NULL
), d AS (
  SELECT feature, value,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code,
         CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS n
  FROM vals
), sizes AS (SELECT DISTINCT feature, n FROM d)
SELECT r.ride_id,
       coalesce((SELECT code FROM d WHERE feature = 'route_id' AND value = r.route_id),
                (SELECT n FROM sizes WHERE feature = 'route_id'), 0) AS route_id,
       coalesce((SELECT code FROM d WHERE feature = 'board_stop_id' AND value = r.board_stop_id),
                (SELECT n FROM sizes WHERE feature = 'board_stop_id'), 0) AS board_stop_id,
       coalesce((SELECT code FROM d WHERE feature = 'alight_stop_id' AND value = r.alight_stop_id),
                (SELECT n FROM sizes WHERE feature = 'alight_stop_id'), 0) AS alight_stop_id,
       coalesce((SELECT code FROM d WHERE feature = 'weekday' AND value = r.weekday),
                (SELECT n FROM sizes WHERE feature = 'weekday'), 0) AS weekday,
       coalesce((SELECT code FROM d WHERE feature = 'weather' AND value = r.weather),
                (SELECT n FROM sizes WHERE feature = 'weather'), 0) AS weather,
       CAST(r.hour AS DOUBLE) AS hour, CAST(r.is_holiday AS DOUBLE) AS is_holiday,
       CASE WHEN isnan(r.headway_sec) THEN NULL ELSE CAST(r.headway_sec AS DOUBLE) END AS headway_sec
FROM roster r WHERE r.alight_stop_id IS NOT NULL
