SELECT DISTINCT tap_id, route_id, vehicle_id, depart_datetime, board_stop_id, alight_stop_id,
       board_datetime, alight_datetime, usertype_code, transport_code AS bus_type_code
FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
