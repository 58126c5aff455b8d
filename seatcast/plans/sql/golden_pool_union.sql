WITH complete AS (
  SELECT * FROM roster
  WHERE route_id IS NOT NULL AND board_stop_id IS NOT NULL AND alight_stop_id IS NOT NULL
    AND weekday IS NOT NULL AND weather IS NOT NULL AND hour IS NOT NULL AND is_holiday IS NOT NULL
    AND headway_sec IS NOT NULL AND NOT isnan(headway_sec)
), support AS (
  SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support
  FROM roster WHERE alight_stop_id IS NOT NULL GROUP BY ALL
), tails AS (
  SELECT quantile_cont(CAST(headway_sec AS DOUBLE), 0.01) AS p_lo,
         quantile_cont(CAST(headway_sec AS DOUBLE), 0.99) AS p_hi FROM complete
), pools AS (
  SELECT 'common' AS sample_type, c.* FROM complete c JOIN support s USING (route_id, board_stop_id, alight_stop_id, hour)
  WHERE s.support >= 100
  UNION ALL
  SELECT 'rare', c.* FROM complete c JOIN support s USING (route_id, board_stop_id, alight_stop_id, hour)
  WHERE s.support >= 1 AND s.support < 10
  UNION ALL
  SELECT 'boundary', c.* FROM complete c, tails
  WHERE c.hour IN (0, 1, 23) OR c.headway_sec <= p_lo OR c.headway_sec >= p_hi
)
SELECT sample_type, ride_id, route_id, hour, headway_sec FROM pools
QUALIFY row_number() OVER (PARTITION BY sample_type ORDER BY md5('42:' || CAST(ride_id AS VARCHAR)), ride_id)
        <= CASE sample_type WHEN 'common' THEN 10 ELSE 5 END
