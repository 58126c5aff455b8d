SELECT vehicle_id || '_' || strftime(depart_datetime, '%Y%m%d%H%M%S') AS trip_round_id,
       count(DISTINCT tap_id) AS taps
FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
WHERE vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL
GROUP BY 1
