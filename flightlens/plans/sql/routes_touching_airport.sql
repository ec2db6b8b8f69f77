SELECT origin, dest, avg(dep_delay) AS avg_dep_delay, count(*) AS n_flights
FROM cleaned_flights
WHERE dep_delay IS NOT NULL
  AND (origin = (SELECT airport FROM busiest_airport) OR dest = (SELECT airport FROM busiest_airport))
GROUP BY origin, dest
