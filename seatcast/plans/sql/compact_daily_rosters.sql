SELECT ride_id, route_id, board_stop_id, alight_stop_id, board_datetime, weekday,
       CAST(hour AS TINYINT) AS hour, CAST(is_holiday AS TINYINT) AS is_holiday,
       weather, CASE WHEN isnan(headway_sec) THEN NULL ELSE headway_sec END AS headway_sec,
       bus_type_code, CAST(seat_capacity AS TINYINT) AS seat_capacity, is_standing,
       CASE WHEN isnan(standing_seconds) THEN NULL ELSE standing_seconds END AS standing_seconds,
       CAST(date_trunc('month', board_datetime) AS DATE) AS month
FROM roster
