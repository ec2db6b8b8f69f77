SELECT origin, carrier, n_departures, n_departures / sum(n_departures) OVER (PARTITION BY origin) AS share
FROM (SELECT origin, carrier, count(*) AS n_departures FROM cleaned_flights GROUP BY origin, carrier) AS c
