WITH complete AS (
  SELECT * FROM roster
  WHERE route_id IS NOT NULL AND board_stop_id IS NOT NULL AND alight_stop_id IS NOT NULL
    AND weekday IS NOT NULL AND weather IS NOT NULL AND hour IS NOT NULL AND is_holiday IS NOT NULL
    AND headway_sec IS NOT NULL AND NOT isnan(headway_sec)
), tails AS (
  SELECT quantile_cont(CAST(headway_sec AS DOUBLE), 0.01) AS p_lo,
         quantile_cont(CAST(headway_sec AS DOUBLE), 0.99) AS p_hi FROM complete
)
SELECT ride_id, hour, headway_sec FROM complete, tails
WHERE hour IN (0, 1, 23) OR headway_sec <= p_lo OR headway_sec >= p_hi
