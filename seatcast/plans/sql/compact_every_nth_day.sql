WITH days AS (
  SELECT service_date, row_number() OVER (ORDER BY service_date) - 1 AS pos
  FROM (SELECT DISTINCT service_date FROM roster)
)
SELECT r.service_date, count(*) AS rows
FROM roster r JOIN days d USING (service_date)
WHERE d.pos % 2 = 0
GROUP BY r.service_date
