WITH r AS (
  SELECT DISTINCT tap_id, vehicle_id, depart_datetime, board_datetime, alight_datetime, transport_code
  FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
  WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
    AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL
), o AS (
  SELECT i.tap_id, i.board_datetime, i.alight_datetime, CAST(c.seat_capacity AS TINYINT) AS seat_capacity,
         CAST((SELECT count(*) FROM r j
                WHERE j.vehicle_id = i.vehicle_id AND j.depart_datetime = i.depart_datetime
                  AND (j.board_datetime < i.board_datetime
                       OR (j.board_datetime = i.board_datetime AND j.tap_id < i.tap_id))
                  AND j.alight_datetime > j.board_datetime
                  AND j.alight_datetime > i.board_datetime) AS INTEGER) AS onboard_before
  FROM r i LEFT JOIN transport_codes c ON c.transport_code = i.transport_code
)
SELECT tap_id, seat_capacity, onboard_before,
       CASE WHEN alight_datetime > board_datetime
            THEN CASE WHEN onboard_before >= seat_capacity THEN 'Y' ELSE 'N' END END AS is_standing
FROM o
