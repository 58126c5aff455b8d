WITH train AS (
  SELECT * FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
), tb AS (SELECT * FROM train WHERE is_standing = 'Y'),
req AS (
  SELECT * FROM scan_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
), f AS (
  SELECT request_id,
         route_id IN (SELECT route_id FROM train) AND route_id IN (SELECT route_id FROM tb) AS ok_route,
         board_stop_id IN (SELECT board_stop_id FROM train) AND board_stop_id IN (SELECT board_stop_id FROM tb) AS ok_board,
         alight_stop_id IN (SELECT alight_stop_id FROM train) AND alight_stop_id IN (SELECT alight_stop_id FROM tb) AS ok_alight,
         upper(strftime(board_datetime, '%a')) IN (SELECT weekday FROM train)
           AND upper(strftime(board_datetime, '%a')) IN (SELECT weekday FROM tb) AS ok_weekday,
         weather IN (SELECT weather FROM train) AND weather IN (SELECT weather FROM tb) AS ok_weather
  FROM req
)
SELECT request_id,
       CASE WHEN NOT coalesce(ok_route, false) THEN 'route_id'
            WHEN NOT coalesce(ok_board, false) THEN 'board_stop_id'
            WHEN NOT coalesce(ok_alight, false) THEN 'alight_stop_id'
            WHEN NOT coalesce(ok_weekday, false) THEN 'weekday'
            WHEN NOT coalesce(ok_weather, false) THEN 'weather' END AS reason
FROM f
WHERE NOT (coalesce(ok_route, false) AND coalesce(ok_board, false) AND coalesce(ok_alight, false)
           AND coalesce(ok_weekday, false) AND coalesce(ok_weather, false))
