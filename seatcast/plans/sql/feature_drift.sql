WITH rides AS (
  SELECT *, board_datetime < TIMESTAMP '2024-12-01' AS old FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime IS NOT NULL),
long AS (
  SELECT 'route_id' AS feature, old, route_id::VARCHAR AS value FROM rides
  UNION ALL SELECT 'board_stop_id' AS feature, old, board_stop_id::VARCHAR AS value FROM rides
  UNION ALL SELECT 'alight_stop_id' AS feature, old, alight_stop_id::VARCHAR AS value FROM rides
  UNION ALL SELECT 'weekday' AS feature, old, weekday::VARCHAR AS value FROM rides
  UNION ALL SELECT 'weather' AS feature, old, weather::VARCHAR AS value FROM rides
  UNION ALL SELECT 'hour' AS feature, old, hour::VARCHAR AS value FROM rides
  UNION ALL SELECT 'is_holiday' AS feature, old, is_holiday::VARCHAR AS value FROM rides
  UNION ALL SELECT 'headway_sec' AS feature, old, CASE WHEN NOT isnan(headway_sec) THEN headway_sec::VARCHAR END AS value FROM rides),
missing AS (
  SELECT feature, avg((value IS NULL)::INT) FILTER (old) AS missing_old,
    avg((value IS NULL)::INT) FILTER (NOT old) AS missing_new,
    count(value) FILTER (old) AS olds, count(value) FILTER (NOT old) AS news
  FROM long GROUP BY feature),
counts AS (
  SELECT feature, value, count(*) FILTER (old) AS o, count(*) FILTER (NOT old) AS n
  FROM long WHERE value IS NOT NULL GROUP BY feature, value),
shares AS (
  SELECT feature, value, o, o / nullif(olds, 0) AS so, n / nullif(news, 0) AS sn
  FROM counts JOIN missing USING (feature)),
running AS (
  SELECT abs(sum(so) OVER w - sum(sn) OVER w) AS gap FROM shares WHERE feature = 'headway_sec'
  WINDOW w AS (ORDER BY value::DOUBLE)),
drift AS (
  SELECT feature, sum(CASE WHEN so IS NOT NULL THEN CASE WHEN o = 0 THEN sn ELSE sn * 0 END END) AS unseen, sum(abs(so - sn)) / 2 AS distance
  FROM shares GROUP BY feature)
SELECT feature, missing_old, missing_new,
  CASE WHEN feature <> 'headway_sec' THEN unseen END AS unseen_share,
  CASE WHEN feature <> 'headway_sec' THEN distance ELSE (SELECT max(gap) FROM running) END AS distance
FROM (SELECT unnest(['route_id', 'board_stop_id', 'alight_stop_id', 'weekday', 'weather', 'hour', 'is_holiday',
                     'headway_sec']) AS feature)
  LEFT JOIN missing USING (feature) LEFT JOIN drift USING (feature)
