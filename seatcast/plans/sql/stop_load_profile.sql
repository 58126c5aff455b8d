WITH r AS (
  SELECT DISTINCT t.tap_id, t.route_id, t.board_stop_id, t.vehicle_id, t.depart_datetime,
         t.board_datetime, t.alight_datetime, c.seat_capacity
  FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1) t
  LEFT JOIN transport_codes c ON c.transport_code = t.transport_code
  WHERE t.transport_code IN ('105', '151', '115', '120', '121', '122')
    AND t.vehicle_id IS NOT NULL AND t.depart_datetime IS NOT NULL
), o AS (
  SELECT i.route_id, i.board_stop_id, hour(i.board_datetime) AS hour, i.seat_capacity,
         (SELECT count(*) FROM r j
           WHERE j.vehicle_id = i.vehicle_id AND j.depart_datetime = i.depart_datetime
             AND (j.board_datetime < i.board_datetime
                  OR (j.board_datetime = i.board_datetime AND j.tap_id < i.tap_id))
             AND j.alight_datetime > i.board_datetime) AS onboard_before
  FROM r i
)
SELECT route_id, board_stop_id, CAST(hour AS INTEGER) AS hour, count(*) AS boardings,
       avg(onboard_before) AS mean_onboard, CAST(max(onboard_before) AS INTEGER) AS max_onboard,
       avg(CASE WHEN onboard_before >= seat_capacity THEN 1.0 ELSE 0.0 END) AS full_share
FROM o GROUP BY ALL
