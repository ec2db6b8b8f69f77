SELECT origin AS airport, carrier,
       CAST(round(CAST(avg(dep_delay) AS DECIMAL(28, 12)), 4) AS DECIMAL(12, 4)) AS dep_delay
FROM cleaned_flights
WHERE dep_delay IS NOT NULL
GROUP BY origin, carrier
