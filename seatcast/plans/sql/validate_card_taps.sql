WITH latest AS (
  SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1
), arrivals AS (
  SELECT tap_id, count(*) AS copies, min(ingest_ts) AS first_ingest_ts FROM card_taps GROUP BY tap_id
)
SELECT l.tap_id,
       CASE WHEN vehicle_id IS NULL OR depart_datetime IS NULL THEN 'missing_trip'
            WHEN transport_code NOT IN ('105', '151', '115', '120', '121', '122') THEN 'not_city_bus'
            WHEN usertype_code NOT IN (SELECT usertype_code FROM rider_types) THEN 'unknown_rider_type'
            WHEN alight_stop_id IS NULL OR alight_datetime IS NULL THEN 'no_tap_out'
            WHEN alight_datetime <= board_datetime THEN 'bad_alight_time'
            ELSE 'ok' END AS status,
       a.copies, a.first_ingest_ts
FROM latest l JOIN arrivals a USING (tap_id)
