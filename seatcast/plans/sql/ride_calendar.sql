SELECT DISTINCT tap_id, CAST(board_datetime AS DATE) AS board_date,
       upper(strftime(board_datetime, '%a')) AS weekday,
       CAST(hour(board_datetime) AS TINYINT) AS hour
FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
