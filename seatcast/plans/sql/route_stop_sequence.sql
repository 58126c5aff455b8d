WITH taps AS (
  SELECT * FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
  WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
    AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL
), visits AS (
  SELECT route_id, board_stop_id AS stop_id, vehicle_id, depart_datetime, board_datetime AS seen FROM taps
  UNION ALL
  SELECT route_id, alight_stop_id, vehicle_id, depart_datetime, alight_datetime FROM taps
  WHERE alight_stop_id IS NOT NULL AND alight_datetime > board_datetime
), reached AS (
  SELECT route_id, stop_id, (epoch_us(min(seen)) - epoch_us(depart_datetime)) / 1e6 AS seconds
  FROM visits GROUP BY route_id, stop_id, vehicle_id, depart_datetime
), medians AS (
  SELECT route_id, stop_id, count(*) AS trips, median(seconds) AS median_seconds
  FROM reached GROUP BY route_id, stop_id
)
SELECT route_id, stop_id,
       CAST(row_number() OVER (PARTITION BY route_id ORDER BY median_seconds, stop_id) AS INTEGER) AS stop_order,
       trips, median_seconds
FROM medians
