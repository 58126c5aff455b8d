SELECT ride_id, min(service_date) AS service_date, min(CASE
    WHEN bus_type_code IS NULL OR bus_type_code NOT IN ('105', '151', '115', '120', '121', '122') THEN 'bad_bus_type'
    WHEN seat_capacity IS DISTINCT FROM (CASE WHEN bus_type_code IN ('105', '151') THEN 20 ELSE 25 END) THEN 'bad_seats'
    WHEN NOT EXISTS (SELECT 1 FROM rider_types t WHERE t.usertype_code = r.usertype_code) THEN 'bad_rider_type'
    WHEN weekday IS NULL OR hour IS NULL OR board_datetime IS NULL
      OR weekday <> upper(strftime(board_datetime, '%a')) OR hour <> hour(board_datetime) THEN 'bad_calendar'
    WHEN is_holiday IS DISTINCT FROM
      EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = r.board_datetime::DATE) THEN 'bad_holiday'
    WHEN is_standing IS NULL OR is_standing NOT IN ('Y', 'N') THEN 'bad_label'
    WHEN standing_seconds IS NULL OR isnan(standing_seconds) OR standing_seconds < 0
      OR (is_standing = 'N' AND standing_seconds <> 0) THEN 'bad_seconds'
    WHEN alight_stop_id IS NULL THEN 'no_alight_stop'
    ELSE 'ok' END) AS status,
  count(*) AS copies
FROM roster r GROUP BY ride_id
