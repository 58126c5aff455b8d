SELECT DISTINCT tap_id, usertype_code,
       coalesce(usertype_code IN ('02', '04', '05'), false) AS is_vulnerable
FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
