SELECT t.tap_id, t.board_date,
       EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = t.board_date) AS is_holiday
FROM (SELECT DISTINCT tap_id, CAST(board_datetime AS DATE) AS board_date FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)) t
