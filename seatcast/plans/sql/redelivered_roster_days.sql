WITH per_ride AS (
  SELECT service_date, ride_id, count(*) AS n FROM roster GROUP BY ALL
)
SELECT service_date, sum(n) AS rows, count(*) FILTER (WHERE n > 1) AS repeated_rides,
       sum(n) - count(*) AS extra_rows
FROM per_ride GROUP BY service_date
HAVING count(*) FILTER (WHERE n > 1) > 0
