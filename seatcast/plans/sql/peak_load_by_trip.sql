WITH r AS (
  SELECT DISTINCT tap_id, vehicle_id, depart_datetime, board_datetime, alight_datetime, transport_code
  FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
  WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
    AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL
    AND alight_datetime > board_datetime
), loads AS (
  SELECT i.vehicle_id, i.depart_datetime,
         (SELECT count(*) FROM r j
           WHERE j.vehicle_id = i.vehicle_id AND j.depart_datetime = i.depart_datetime
             AND j.board_datetime <= i.board_datetime AND j.alight_datetime > i.board_datetime) AS load
  FROM r i
), trips AS (
  SELECT vehicle_id, depart_datetime, count(*) AS riders, min(transport_code) AS code
  FROM r GROUP BY ALL
)
SELECT t.vehicle_id, t.depart_datetime, t.riders, CAST(max(l.load) AS INTEGER) AS peak_load,
       CAST(c.seat_capacity AS TINYINT) AS seat_capacity, max(l.load) > c.seat_capacity AS overcrowded
FROM trips t
JOIN loads l USING (vehicle_id, depart_datetime)
LEFT JOIN transport_codes c ON c.transport_code = t.code
GROUP BY t.vehicle_id, t.depart_datetime, t.riders, c.seat_capacity
