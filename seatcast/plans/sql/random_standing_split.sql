WITH rows AS (
  SELECT ride_id, standing_seconds FROM roster
  WHERE alight_stop_id IS NOT NULL AND is_standing = 'Y' AND standing_seconds IS NOT NULL
)
SELECT ride_id, standing_seconds,
       row_number() OVER (ORDER BY md5('standing:42:' || CAST(ride_id AS VARCHAR)), ride_id)
         <= (SELECT ceil(count(*) * 0.2::DECIMAL(20, 10)) FROM rows) AS is_valid
FROM rows
