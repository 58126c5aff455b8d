WITH req AS (
  SELECT * FROM scan_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
), seg AS (
  SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support,
         avg(CASE WHEN is_standing = 'Y' THEN 1.0 ELSE 0.0 END) AS proba,
         avg(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE is_standing = 'Y') AS seconds
  FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
  GROUP BY ALL
), j AS (
  SELECT r.request_id, r.board_datetime, coalesce(s.support, 0) AS support, s.proba, s.seconds
  FROM req r LEFT JOIN seg s
    ON s.route_id = r.route_id AND s.board_stop_id = r.board_stop_id
   AND s.alight_stop_id = r.alight_stop_id AND s.hour = hour(r.board_datetime)
)
SELECT request_id, support, proba, seconds,
       CASE WHEN support < 10 OR board_datetime IS NULL THEN 'INSUFFICIENT_DATA'
            WHEN proba < 0.5 THEN 'LOW'
            WHEN seconds IS NULL OR seconds <= 300 THEN 'MEDIUM'
            ELSE 'HIGH' END AS risk_level
FROM j
