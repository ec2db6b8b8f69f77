SELECT origin, CAST(substr(crs_dep_time, 1, 2) AS INTEGER) AS hour, count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay
FROM cleaned_flights
WHERE crs_dep_time IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY origin, substr(crs_dep_time, 1, 2)
