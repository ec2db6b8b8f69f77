SELECT carrier, year, count(*) AS n_flights,
       count(DISTINCT (origin, dest)) AS n_routes, count(DISTINCT origin) AS n_origins
FROM cleaned_flights
GROUP BY carrier, year
