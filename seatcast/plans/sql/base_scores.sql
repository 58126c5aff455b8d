WITH t AS (
  SELECT CASE WHEN is_standing = 'Y' THEN 1 ELSE 0 END AS y, standing_seconds FROM roster
  WHERE alight_stop_id IS NOT NULL AND board_datetime < TIMESTAMP '2024-12-01 00:00:00'
), a AS (
  SELECT avg(y) AS p, avg(CAST(standing_seconds AS DOUBLE)) FILTER (WHERE y = 1) AS s FROM t
)
SELECT p AS positive_rate, CASE WHEN p > 0 AND p < 1 THEN ln(p / (1 - p)) END AS log_odds, s AS mean_seconds
FROM a
