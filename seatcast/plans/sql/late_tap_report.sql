WITH t AS (
  SELECT tap_id, arg_max(board_datetime, ingest_ts) AS board_datetime, min(ingest_ts) AS first_ingest
  FROM card_taps GROUP BY tap_id
)
SELECT CAST(board_datetime AS DATE) AS board_date, count(*) AS taps,
       count(*) FILTER (WHERE first_ingest > CAST(CAST(board_datetime AS DATE) + 1 AS TIMESTAMP)
                                            + INTERVAL 6 HOUR) AS late_taps,
       max((epoch_us(first_ingest) - epoch_us(board_datetime)) / 3600e6) AS max_delay_hours
FROM t
GROUP BY 1
