SELECT 'ride_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ride_id IS NULL) AS missing FROM roster
UNION ALL
SELECT 'service_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE service_date IS NULL) AS missing FROM roster
UNION ALL
SELECT 'trip_round_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_round_id IS NULL) AS missing FROM roster
UNION ALL
SELECT 'route_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE route_id IS NULL) AS missing FROM roster
UNION ALL
SELECT 'board_stop_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE board_stop_id IS NULL) AS missing FROM roster
UNION ALL
SELECT 'alight_stop_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE alight_stop_id IS NULL) AS missing FROM roster
UNION ALL
SELECT 'board_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE board_datetime IS NULL) AS missing FROM roster
UNION ALL
SELECT 'weekday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weekday IS NULL) AS missing FROM roster
UNION ALL
SELECT 'hour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hour IS NULL) AS missing FROM roster
UNION ALL
SELECT 'is_holiday' AS column_name, count(*) AS rows, count(*) FILTER (WHERE is_holiday IS NULL) AS missing FROM roster
UNION ALL
SELECT 'weather' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weather IS NULL) AS missing FROM roster
UNION ALL
SELECT 'headway_sec' AS column_name, count(*) AS rows, count(*) FILTER (WHERE headway_sec IS NULL OR isnan(headway_sec)) AS missing FROM roster
UNION ALL
SELECT 'bus_type_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bus_type_code IS NULL) AS missing FROM roster
UNION ALL
SELECT 'bus_type_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bus_type_name IS NULL) AS missing FROM roster
UNION ALL
SELECT 'seat_capacity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seat_capacity IS NULL) AS missing FROM roster
UNION ALL
SELECT 'usertype_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usertype_code IS NULL) AS missing FROM roster
UNION ALL
SELECT 'usertype_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usertype_name IS NULL) AS missing FROM roster
UNION ALL
SELECT 'is_standing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE is_standing IS NULL) AS missing FROM roster
UNION ALL
SELECT 'standing_seconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE standing_seconds IS NULL OR isnan(standing_seconds)) AS missing FROM roster
