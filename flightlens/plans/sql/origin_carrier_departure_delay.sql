SELECT origin, carrier, avg(dep_delay) AS avg_dep_delay, count(*) AS n_flights
FROM cleaned_flights
WHERE dep_delay IS NOT NULL
GROUP BY origin, carrier
