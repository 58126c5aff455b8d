SELECT ride_id, board_datetime, CAST(coalesce(is_standing = 'Y', false) AS INTEGER) AS y_standing,
       NOT coalesce(board_datetime < TIMESTAMP '2024-12-01 00:00:00', false) AS is_valid
FROM roster WHERE alight_stop_id IS NOT NULL
