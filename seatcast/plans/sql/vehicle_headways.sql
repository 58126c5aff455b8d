WITH arrivals AS (
  SELECT route_id, board_stop_id, vehicle_id, depart_datetime, min(board_datetime) AS arrival
  FROM (SELECT DISTINCT tap_id, route_id, board_stop_id, vehicle_id, depart_datetime, board_datetime
        FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
        WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
          AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL)
  GROUP BY ALL
)
SELECT route_id, board_stop_id, vehicle_id, depart_datetime, arrival,
       (epoch_us(arrival) - epoch_us(lag(arrival) OVER (
           PARTITION BY route_id, board_stop_id, CAST(arrival AS DATE)
           ORDER BY arrival, vehicle_id, depart_datetime))) / 1e6 AS headway_sec
FROM arrivals
