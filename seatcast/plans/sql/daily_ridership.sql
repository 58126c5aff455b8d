SELECT route_id, CAST(board_datetime AS DATE) AS board_date, min(transport_code) AS transport_code,
       count(DISTINCT tap_id) AS taps, count(DISTINCT card_id) AS cards
FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
GROUP BY 1, 2
