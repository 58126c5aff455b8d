SELECT t.tap_id, t.transport_code AS bus_type_code, c.type_name AS bus_type_name,
       CAST(c.seat_capacity AS TINYINT) AS seat_capacity
FROM (SELECT DISTINCT tap_id, transport_code FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
      WHERE transport_code IN ('105', '151', '115', '120', '121', '122')) t
LEFT JOIN transport_codes c ON c.transport_code = t.transport_code
