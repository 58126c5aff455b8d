WITH r AS (
  SELECT DISTINCT t.tap_id, t.vehicle_id, t.depart_datetime, t.board_datetime, t.alight_datetime,
         c.seat_capacity
  FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1) t LEFT JOIN transport_codes c ON c.transport_code = t.transport_code
  WHERE t.transport_code IN ('105', '151', '115', '120', '121', '122')
    AND t.vehicle_id IS NOT NULL AND t.depart_datetime IS NOT NULL
), ranked AS (
  SELECT i.tap_id, j.alight_datetime AS a, i.seat_capacity,
         row_number() OVER (PARTITION BY i.tap_id ORDER BY j.alight_datetime DESC) AS k
  FROM r i JOIN r j
    ON j.vehicle_id = i.vehicle_id AND j.depart_datetime = i.depart_datetime
   AND (j.board_datetime < i.board_datetime
        OR (j.board_datetime = i.board_datetime AND j.tap_id < i.tap_id))
   AND j.alight_datetime > j.board_datetime
), tfree AS (
  SELECT tap_id, a AS t_free FROM ranked WHERE k = seat_capacity
)
SELECT r.tap_id,
       CASE WHEN r.alight_datetime > r.board_datetime
            THEN CASE WHEN f.t_free > r.board_datetime THEN 'Y' ELSE 'N' END END AS is_standing,
       CASE WHEN r.alight_datetime > r.board_datetime
            THEN CASE WHEN f.t_free > r.board_datetime
                      THEN (epoch_us(least(f.t_free, r.alight_datetime)) - epoch_us(r.board_datetime)) / 1e6
                      ELSE 0.0 END END AS standing_seconds
FROM r LEFT JOIN tfree f ON f.tap_id = r.tap_id
