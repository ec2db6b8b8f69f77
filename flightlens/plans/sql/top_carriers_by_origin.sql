SELECT origin, rank, carrier, avg_dep_delay, n_flights
FROM (SELECT origin, carrier, avg_dep_delay, n_flights,
             CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_dep_delay, carrier) AS INTEGER) AS rank
      FROM (SELECT origin, carrier, avg(dep_delay) AS avg_dep_delay, count(*) AS n_flights
            FROM cleaned_flights WHERE dep_delay IS NOT NULL
            GROUP BY origin, carrier) AS means) AS ranked
WHERE rank <= 10
