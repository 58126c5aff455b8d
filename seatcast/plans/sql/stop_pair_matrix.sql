SELECT route_id, board_stop_id, alight_stop_id, count(*) AS riders,
       count(*) FILTER (WHERE usertype_code IN ('02', '04', '05')) AS vulnerable_riders
FROM (SELECT DISTINCT tap_id, route_id, board_stop_id, alight_stop_id, usertype_code
      FROM (SELECT * FROM card_taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY ingest_ts DESC) = 1)
      WHERE transport_code IN ('105', '151', '115', '120', '121', '122')
        AND alight_stop_id IS NOT NULL)
GROUP BY ALL
