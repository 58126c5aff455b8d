WITH scanned AS (
  SELECT request_id, board_stop_id AS v FROM scan_requests
  UNION ALL SELECT request_id, alight_stop_id FROM scan_requests),
counted AS (
  SELECT v, count(DISTINCT request_id) AS requests FROM scanned
  WHERE v IS NOT NULL AND v NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) GROUP BY v),
guessed AS (
  SELECT v, requests,
    (SELECT min(stop_id) FROM stops WHERE stop_id = trim(v, ' ')) AS a,
    (SELECT min(stop_id) FROM stops
     WHERE length(trim(v, ' ')) < 8 AND stop_id = lpad(trim(v, ' '), 8, '0')) AS b
  FROM counted)
SELECT v AS scanned_stop_id, requests,
  CASE WHEN a IS NOT NULL THEN 'spaces' WHEN b IS NOT NULL THEN 'lost_zeros' ELSE 'unknown' END AS cause,
  coalesce(a, b) AS likely_stop_id
FROM guessed
