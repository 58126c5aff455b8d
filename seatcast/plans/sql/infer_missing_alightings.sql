WITH taps AS (
  SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1),
ordered AS (
  SELECT *, lead(board_stop_id) OVER w AS s, lead(board_datetime) OVER w AS d FROM taps
  WINDOW w AS (PARTITION BY card_id ORDER BY board_datetime, tap_id)),
riders AS (
  SELECT tap_id, vehicle_id, depart_datetime, board_datetime,
    CASE WHEN d::DATE = board_datetime::DATE THEN s END AS next_stop_id
  FROM ordered
  WHERE alight_stop_id IS NULL AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL),
places AS (SELECT stop_id, radians(lat) AS lat, radians(lon) AS lon FROM stops WHERE isfinite(lat) AND isfinite(lon)),
near AS (
  SELECT a.stop_id AS next_stop_id, b.stop_id, 2 * 6371000 * asin(least(1, sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS metres
  FROM places a, places b),
found AS (
  SELECT r.tap_id, n.stop_id, n.metres, min(t.alight_datetime) AS exit_time
  FROM riders r JOIN taps t USING (vehicle_id, depart_datetime)
  JOIN near n ON n.next_stop_id = r.next_stop_id AND n.stop_id = t.alight_stop_id
  WHERE t.alight_datetime > r.board_datetime AND n.metres <= 1000
  GROUP BY r.tap_id, n.stop_id, n.metres
  QUALIFY row_number() OVER (PARTITION BY r.tap_id ORDER BY n.metres, n.stop_id) = 1)
SELECT tap_id, next_stop_id, stop_id AS inferred_stop_id, metres AS distance_m, exit_time AS inferred_alight_datetime
FROM riders LEFT JOIN found USING (tap_id)
