WITH rows AS (
  SELECT ride_id, CAST(coalesce(is_standing = 'Y', false) AS INTEGER) AS y_standing
  FROM roster WHERE alight_stop_id IS NOT NULL
), counts AS (
  SELECT y_standing, count(*) AS n FROM rows GROUP BY 1
), base AS (
  SELECT y_standing, n, floor(n * 0.2::DECIMAL(20, 10)) AS b, n * 0.2::DECIMAL(20, 10) - floor(n * 0.2::DECIMAL(20, 10)) AS rem
  FROM counts
), quotas AS (
  SELECT y_standing,
         b + CASE WHEN row_number() OVER (ORDER BY rem DESC, y_standing DESC)
                       <= (SELECT ceil(sum(n) * 0.2::DECIMAL(20, 10)) - sum(b) FROM base) THEN 1 ELSE 0 END AS quota
  FROM base
)
SELECT r.ride_id, r.y_standing,
       row_number() OVER (PARTITION BY r.y_standing ORDER BY md5('42:' || CAST(r.ride_id AS VARCHAR)), r.ride_id)
         <= q.quota AS is_valid
FROM rows r JOIN quotas q USING (y_standing)
