SELECT t.tap_id, t.usertype_code, r.usertype_name
FROM (SELECT DISTINCT tap_id, usertype_code FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)) t
LEFT JOIN rider_types r ON r.usertype_code = t.usertype_code
